"""Learned labels and scores on made-up tables with a planted signal.

All rows below are invented for the test. Odd rows are included: blank and
space-only sources, NULL comments, cases without log rows, NULL land use.
"""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from civicflow.plans import models as M
from civicflow.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 11, 2, 12, 0, 0)


def write_tables(spark, folder, tables):
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("planted"))
    cases, logs, insp, hearings, failed = [], [], [], [], []
    reviews, permits = [], []
    base = dt.datetime(2021, 6, 1, 9, 0)
    for i in range(1200):
        key = 1_000_000 + i
        kind = ["Staff", "Citizen", "Web"][i % 3]
        src = kind if i % 5 else ("" if i % 2 else " ")  # one in five blank
        case_type = "Lot Cleaning" if i % 2 else "Housing Standards"
        opened = base + dt.timedelta(days=i % 1000, hours=i % 7)
        cases.append((key, f"CE21-{i:05d}", 1, case_type, 10_000 + i % 50, opened, opened, src, 28.5, -81.4,
                      None if i % 11 == 0 else "Single Family"))
        words = {"Staff": "inspector patrol sweep observed", "Citizen": "neighbor complaint caller upset",
                 "Web": "online portal form submitted"}[kind]
        if i % 13:
            logs.append((key, "Note", f"{words} unrelated text {i % 17}"))
        logs.append((key, "Note", None))
        # hearing outcome planted on the case type
        if case_type == "Lot Cleaning":
            hearings.append((key, "Code Enforcement Board Hearing", "Fined"))
        insp.append((key, opened + dt.timedelta(days=3)))
        failed.append((key, "30.1", "30.1.2", "tall grass"))
        # review lateness planted on the department
        dept = "SLOW" if i % 2 else "FAST"
        due = opened + dt.timedelta(days=10)
        done = due + dt.timedelta(days=5) if dept == "SLOW" else due - dt.timedelta(days=2)
        if i % 9 == 0:
            done = None
        permits.append((3_000_000 + i, f"BLD{i:06d}", "New house", "Build", "Open", "Intake", 10_000 + i % 50,
                        "111", opened, None, "Electronic", "R1", None, None, None, None))
        reviews.append((3_000_000 + i, 7, dept, "Plans", f"emp{i % 4}", "Y", due, done))
    tables = {
        "caseinfo": cases, "caselog": logs, "caseinsp": insp, "casehearing": hearings, "casefailed": failed,
        "bldgappl": permits, "bldgreview": reviews,
        "staff": [("EMP0", "Ana Example", None), ("EMP1", "Bo Example", None)],
    }
    write_tables(spark, folder, tables)
    return folder


def test_source_classifier_learns_planted_words(spark, planted):
    out = M.case_source_classifier(spark, planted)
    assert out.count() == 1200  # every case scored
    preds = M.case_source_predictions(
        spark.read.parquet(os.path.join(planted, "caseinfo.parquet")),
        spark.read.parquet(os.path.join(planted, "caselog.parquet")),
    )
    acc = M.holdout_accuracy(preds, "label", "predicted")
    assert acc > 0.9, acc
    unlabelled = out.filter("split = 'unlabelled'")
    assert unlabelled.count() == 240
    assert unlabelled.filter("predicted_source IS NULL").count() == 0


def test_source_classifier_keeps_no_row_for_each_word(spark, planted, monkeypatch):
    """What it writes grows with comments, cases and their sources."""
    written, write = [], M.materialize

    def counted(frame):
        out = write(frame)
        written.append(out.count())
        return out

    monkeypatch.setattr(M, "materialize", counted)
    assert M.case_source_classifier(spark, planted).count() == 1200
    assert max(written) <= 3 * 1200


def test_hearing_risk_separates_planted_types(spark, planted):
    scores = M.hearing_risk_scores(spark, planted, as_of=AS_OF)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(scores.filter("split = 'holdout'"))
    assert auc > 0.95, auc
    new = M.hearing_risk_model(spark, planted, as_of=AS_OF)
    assert new.count() == scores.filter("split = 'new'").count() > 0
    lot = new.filter("case_type = 'Lot Cleaning'").agg({"p_hearing": "min"}).first()[0]
    house = new.filter("case_type = 'Housing Standards'").agg({"p_hearing": "max"}).first()[0]
    assert lot > 0.8 and house < 0.2


def test_review_delay_separates_planted_departments(spark, planted):
    scores = M.review_delay_scores(spark, planted, as_of=AS_OF)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y").evaluate(scores.filter("split = 'holdout'"))
    assert auc > 0.95, auc
    fc = M.review_delay_forecast(spark, planted, as_of=AS_OF)
    open_reviews = [r for r in fc.collect()]
    assert len(open_reviews) == 1200 // 9 + 1
    for r in open_reviews:
        if r.already_overdue:
            assert r.p_late == 1.0
        elif r.dept == "SLOW":
            assert r.predicted_late


def test_source_classifier_without_recorded_sources(spark, tmp_path):
    folder = str(tmp_path / "unlabelled")
    opened = dt.datetime(2024, 1, 1)
    write_tables(spark, folder, {
        "caseinfo": [(1, "CE-1", 1, "Lot Cleaning", 5, opened, opened, None, None, None, None),
                     (2, "CE-2", 1, "Lot Cleaning", 5, opened, opened, " ", None, None, None)],
        "caselog": [(1, "Note", "made-up note text")],
    })
    rows = M.case_source_classifier(spark, folder).collect()
    assert len(rows) == 2 and all(r.predicted_source is None and r.split == "unlabelled" for r in rows)
