"""The campaign job's saved tables are used for the same contacts, and only for those."""

import os

from pyspark.sql import functions as F

from tabspark.plans import bank


def test_saved_campaign_is_used_until_the_contacts_change(spark, data_root, scratch, monkeypatch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "bank_contacts.parquet"))
    source.write.parquet(f"{scratch}/a/bank_contacts.parquet")
    runs = []
    job = bank.campaign_response_model
    monkeypatch.setattr(bank, "campaign_response_model", lambda *a: runs.append(a) or job(*a))
    points = bank.campaign_roc(spark, f"{scratch}/a", f"{scratch}/out").collect()
    assert len(runs) == 1 and points[0]["threshold"] is None and (points[-1]["fpr"], points[-1]["tpr"]) == (1, 1)
    scores = bank.score_contacts(spark, f"{scratch}/a", f"{scratch}/out")
    assert len(runs) == 1 and scores.where("on_test_side").count() > 0
    source.where("contact_id % 5 > 0").write.parquet(f"{scratch}/b/bank_contacts.parquet")
    fewer = bank.score_contacts(spark, f"{scratch}/b", f"{scratch}/out")
    assert len(runs) == 2 and fewer.where(F.col("contact_id") % 5 == 0).isEmpty()
