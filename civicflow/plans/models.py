"""Learned labels and risk scores.

* ``case_source_classifier``: multinomial naive Bayes over hashed words of a
  case's log text plus its case type, written as DataFrame aggregates. Each
  comment travels once, as one row, to meet its case; its score is summed where
  it lies. A chronic case with a huge log never becomes one document in one task.
* ``hearing_risk_model`` and ``review_delay_forecast``: logistic regression
  (Spark ML) on a handful of categorical and numeric features.

Every case or review is scored. A deterministic hash of the key only decides
which labelled rows are used for fitting and which are held out to measure
accuracy; nothing is dropped or sampled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.functions import text as T
from civicflow.operators import enforcement as E
from civicflow.operators import permits as P
from civicflow.operators.staff import resolve_names
from civicflow.session import materialize, resolve_as_of
from civicflow.sources.tables import Tables

NB_BUCKETS = 1 << 18
NB_ALPHA = 1.0
HOLDOUT_FRACTION = 5  # one labelled row in five is held out


def holdout_flag(key: str) -> F.Column:
    """Deterministic train / held-out assignment of a labelled row."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("holdout")), F.lit(HOLDOUT_FRACTION)) == 0


def _case_words(caselog: DataFrame, caseinfo: DataFrame) -> DataFrame:
    """(apcasekey, words): the hashed words of each log comment, and one
    pseudo-word for each case's type."""
    def hashed(word: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(word), F.lit(NB_BUCKETS)).cast("int")

    words = F.filter(F.split(F.lower("comments"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    comments = caselog.filter(F.col("comments").isNotNull()).select("apcasekey", F.transform(words, hashed).alias("words"))
    case_type = F.concat(F.lit("type="), F.coalesce(T.fold("apdesc"), F.lit("?")))
    return comments.unionByName(caseinfo.select("apcasekey", F.array(hashed(case_type)).alias("words")))


def case_source_predictions(caseinfo: DataFrame, caselog: DataFrame) -> DataFrame:
    """Per case: recorded source class (folded) if any, the predicted class,
    its usual spelling, its posterior probability among the sources that share
    a word with the case, and whether the case was used for training, held
    out, or is unlabelled. A case that shares no word with any source gets the
    most frequent one.

    Sources are free text of any number, so every step keeps them as rows."""
    cases = caseinfo.select(
        "apcasekey",
        F.when(~T.is_blank("src"), T.fold("src")).alias("label"),
        F.when(~T.is_blank("src"), F.col("src")).alias("src"),
    ).withColumn(
        "split",
        F.when(F.col("label").isNull(), F.lit("unlabelled"))
        .when(holdout_flag("apcasekey"), F.lit("holdout"))
        .otherwise(F.lit("train")),
    )
    train = materialize(cases.filter(F.col("split") == "train").select("apcasekey", "label", "src"))
    # Merged at every size, so that the comments of a case end up together and
    # their scores are summed before they are shuffled.
    labels = train.groupBy("apcasekey").agg(F.collect_list("label").alias("labels"))
    texts = materialize(_case_words(caselog, caseinfo).join(labels.hint("merge"), "apcasekey", "left"))
    word_counts = materialize(
        texts.select("words", F.explode("labels").alias("label")).select("label", F.explode("words").alias("bucket"))
        .groupBy("label", "bucket").agg(F.count("*").alias("c"))
    )
    n_train = max(train.count(), 1)

    # Per source its prior and the log-likelihood of a word it never had; per
    # source and word what having had the word adds to that.
    sources = materialize(
        train.groupBy("label").agg(F.count("*").alias("docs"), F.min("src").alias("spelling"))
        .join(word_counts.groupBy("label").agg(F.sum("c").alias("total")), "label")
        .select(
            "label", "spelling", "docs", F.log(F.col("docs") / n_train).alias("prior"),
            F.log(NB_ALPHA / (F.col("total") + NB_ALPHA * NB_BUCKETS)).alias("unseen"),
        )
    )
    weights = materialize(word_counts.select("bucket", "label", F.log((F.col("c") + NB_ALPHA) / NB_ALPHA).alias("delta")))
    sizes = materialize(texts.groupBy("apcasekey").agg(F.sum(F.size("words")).alias("words")))
    words = texts.select("apcasekey", F.explode("words").alias("bucket"))
    added = words.join(weights, "bucket").groupBy("apcasekey", "label").agg(F.sum("delta").alias("added"))
    scores = materialize(
        added.join(sources, "label").join(sizes, "apcasekey").select(
            "apcasekey", "label", "spelling", (F.col("prior") + F.col("added") + F.col("words") * F.col("unseen")).alias("score")
        )
    )
    # Ties go to the smallest source.
    best = materialize(
        scores.groupBy("apcasekey").agg(F.min(F.struct((-F.col("score")).alias("loss"), "label", "spelling")).alias("best"))
    )
    weight = F.sum(F.exp(F.col("score") + F.col("best.loss"))).alias("weight")
    sure = scores.join(best, "apcasekey").groupBy("apcasekey").agg(weight)
    usual = sources.orderBy(F.desc("docs"), "label").first()
    label, spelling = (usual.label, usual.spelling) if usual else (None, None)
    return cases.join(best, "apcasekey", "left").join(sure, "apcasekey", "left").select(
        "apcasekey", "src", "label",
        F.coalesce("best.label", F.lit(label).cast("string")).alias("predicted"),
        F.coalesce("best.spelling", F.lit(spelling).cast("string")).alias("predicted_spelling"),
        (1.0 / F.col("weight")).alias("probability"), "split",
    )


def case_source_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake source learned from log text and case type, for every case:
    the recorded source (if any), the predicted source in its smallest
    recorded spelling, its probability and the row's role (train, holdout or
    unlabelled)."""
    t = Tables(spark, tables_dir)
    preds = case_source_predictions(t.caseinfo, t.caselog)
    return preds.select(
        "apcasekey",
        F.col("src").alias("recorded_source"),
        F.col("predicted_spelling").alias("predicted_source"),
        "probability",
        "split",
    )


def holdout_accuracy(predictions: DataFrame, label: str, predicted: str) -> float:
    row = predictions.filter(F.col("split") == "holdout").agg(
        F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("acc")
    ).first()
    return row.acc


def _fit_logistic(train: DataFrame, categorical: list[str], numeric: list[str], multi: list[str]):
    # One indexer and one encoder for all categorical columns: a single pass
    # over the training rows to learn every vocabulary.
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(
            inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"
        ),
    ]
    encoded = [f"{c}_oh" for c in categorical]
    for c in multi:
        stages.append(CountVectorizer(inputCol=c, outputCol=f"{c}_mh", binary=True, minDF=1.0, vocabSize=2**31 - 1))
        encoded.append(f"{c}_mh")
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="y", maxIter=40, regParam=0.01))
    return Pipeline(stages=stages).fit(train)


def _positive_probability(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.withColumn("p", vector_to_array("probability")[1])


def hearing_features(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """One row per case opened by the run time: case type, land use,
    violation groups, inspection lag and the observed hearing outcome."""
    cases = t.caseinfo.filter(F.col("adddttm") <= D.ts_literal(as_of)).select(
        "apcasekey", "apno", "apdesc", "adddttm",
        F.coalesce(T.fold("apdesc"), F.lit("?")).alias("case_type"),
        F.coalesce(T.fold("dordesc"), F.lit("?")).alias("land_use"),
    )
    first = E.first_inspection(t.caseinsp, as_of)
    groups = t.casefailed.select("casekey", T.section_group("codesection").alias("g")).distinct().groupBy(
        "casekey"
    ).agg(F.collect_set("g").alias("groups"))  # bounded by the code catalogue
    hear = E.hearing_cases(t.casehearing).select(F.col("casekey").alias("hkey"))
    rows = (
        cases.join(first, "apcasekey", "left")
        .join(groups, F.col("apcasekey") == F.col("casekey"), "left")
        .join(hear, F.col("apcasekey") == F.col("hkey"), "left")
    )
    lag = E.inspection_lag("first_inspection_date", "adddttm", clamp=True)
    return rows.select(
        "apcasekey", "apno", "apdesc", "adddttm", "case_type", "land_use",
        F.coalesce("groups", F.array(F.lit("OTHER"))).alias("groups"),
        F.log1p(F.coalesce(lag, F.lit(0)).cast("double")).alias("log_lag"),
        F.col("first_inspection_date").isNotNull().cast("double").alias("inspected"),
        F.col("hkey").isNotNull().cast("double").alias("y"),
    )


def hearing_risk_scores(spark: SparkSession, tables_dir: str, as_of=None, horizon_days: int = 365) -> DataFrame:
    """All cases scored, with their role: cases older than ``horizon_days``
    have an observed outcome (train / holdout); newer ones are 'new'."""
    as_of = resolve_as_of(spark, as_of)
    feats = materialize(hearing_features(Tables(spark, tables_dir), as_of))
    cutoff = as_of - _dt.timedelta(days=horizon_days)
    feats = feats.withColumn(
        "split",
        F.when(F.col("adddttm") > D.ts_literal(cutoff), F.lit("new"))
        .when(holdout_flag("apcasekey"), F.lit("holdout"))
        .otherwise(F.lit("train")),
    )
    model = _fit_logistic(
        feats.filter(F.col("split") == "train"), ["case_type", "land_use"], ["log_lag", "inspected"], ["groups"]
    )
    return _positive_probability(model, feats).select(
        "apcasekey", "apno", "apdesc", "adddttm", "split", "y", "p"
    )


def hearing_risk_model(spark: SparkSession, tables_dir: str, as_of=None, horizon_days: int = 365) -> DataFrame:
    """Probability that each new case (opened within ``horizon_days`` before
    the run time) reaches a code enforcement board hearing, from its type,
    violation groups, land use and inspection lag. The model is fitted on
    older cases whose outcome had time to happen."""
    scored = hearing_risk_scores(spark, tables_dir, as_of, horizon_days)
    return scored.filter(F.col("split") == "new").select(
        "apcasekey", "apno", F.col("apdesc").alias("case_type"), "adddttm", F.col("p").alias("p_hearing")
    )


def review_features(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """One row per review with a due time, as it stood at the run time: a
    later completion was not known then, and the review is open."""
    known = t.bldgreview.withColumn("compdttm", F.when(F.col("compdttm") <= D.ts_literal(as_of), F.col("compdttm")))
    reviews = known.filter(F.col("suspdt").isNotNull())
    permits = t.bldgappl.select(
        "apbldgkey",
        P.appl_type().alias("appl_type"),
        F.coalesce(T.fold("planrevtypecd"), F.lit("?")).alias("plan_type"),
        F.coalesce(T.fold("plansubmittal"), F.lit("?")).alias("submittal"),
    )
    reviewer = F.coalesce(T.fold("assignto"), F.lit("?"))
    load = known.groupBy(reviewer.alias("reviewer")).agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count(F.when(F.col("compdttm").isNull(), 1)).alias("open_now"),
    )
    rows = reviews.withColumn("reviewer", reviewer).join(permits, "apbldgkey", "left").join(load, "reviewer", "left")
    rows = resolve_names(rows, "reviewer", t.staff, "reviewer_name", active_only=False)
    return rows.select(
        "apbldgkey", "apbldgreviewtypekey", "dept", "reviewer", "reviewer_name", "suspdt", "compdttm",
        F.coalesce(T.fold("dept"), F.lit("?")).alias("dept_key"),
        F.coalesce("appl_type", F.lit("?")).alias("appl_type"),
        F.coalesce("plan_type", F.lit("?")).alias("plan_type"),
        F.coalesce("submittal", F.lit("?")).alias("submittal"),
        F.log1p(F.col("assigned").cast("double")).alias("log_assigned"),
        F.log1p(F.col("open_now").cast("double")).alias("log_open"),
        F.when(F.col("compdttm").isNotNull(), (F.col("compdttm") > F.col("suspdt")).cast("double")).alias("y"),
    )


def review_delay_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    feats = materialize(review_features(Tables(spark, tables_dir), as_of))
    key = F.concat_ws("|", "apbldgkey", "apbldgreviewtypekey", "suspdt")
    feats = feats.withColumn("_k", key).withColumn(
        "split",
        F.when(F.col("y").isNull(), F.lit("open"))
        .when(holdout_flag("_k"), F.lit("holdout"))
        .otherwise(F.lit("train")),
    )
    model = _fit_logistic(
        feats.filter(F.col("split") == "train"),
        ["dept_key", "appl_type", "plan_type", "submittal"],
        ["log_assigned", "log_open"],
        [],
    )
    return _positive_probability(model, feats).drop("_k")


def review_delay_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per open plan review with a due time: the probability that it is
    completed after its due time. Reviews already past due at the run time
    are late for certain (probability 1)."""
    as_of = resolve_as_of(spark, as_of)
    scored = review_delay_scores(spark, tables_dir, as_of).filter(F.col("split") == "open")
    overdue = F.col("suspdt") < D.ts_literal(as_of)
    p = F.when(overdue, F.lit(1.0)).otherwise(F.col("p"))
    return scored.select(
        "apbldgkey", "apbldgreviewtypekey", "dept", "reviewer", "reviewer_name", "suspdt",
        overdue.alias("already_overdue"), p.alias("p_late"), (p >= 0.5).alias("predicted_late"),
    )
