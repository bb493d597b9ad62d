"""The corpus jobs over small made-up tables of a data folder."""

from __future__ import annotations

import hashlib

from tripflow.llm import queries


def test_personal_data_counts_by_kind(spark, scratch):
    # Made-up addresses and numbers; the card number is a public test value.
    texts = ["a@b.example c@d.example 10.0.0.1", "+1 (017) 555-7713 then 4111 1111 1111 1111 and +1 (017) 555-7714", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = queries.personal_data_spans(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 1, 0, 0), (0, 0, 1, 2), (0, 0, 0, 0)]
    assert rows[0].base_sha256 == hashlib.sha256(b"email:0:11,email:12:23,ip:24:32").hexdigest()
