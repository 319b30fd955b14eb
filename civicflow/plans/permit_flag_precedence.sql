SELECT apbldgkey,
       coalesce(iss_permit_express, proc_permit_express, 'N') AS permit_exp,
       coalesce(iss_private_provider, proc_private_provider, 'N') AS private_provider
FROM bldgappl
