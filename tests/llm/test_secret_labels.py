"""Labels of the secret scan, and what a forest trained on them makes of other forms. Credentials are made up for the test."""

import random

from pyspark.sql import functions as F

from sitepulse.llm import secrets


def test_forms_that_were_held_out_are_found(spark):
    draw = random.Random(3)

    def made(n, letters="0123456789abcdef"):
        return "".join(draw.choice(letters) for _ in range(n))

    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    # Made-up credentials and digests.
    seen = [f'token = "{made(40)}"' if i % 3 else f"secret: {made(32, mixed)}" for i in range(60)] + [f"commit {made(40)} done" for _ in range(60)]
    held = [f"api_key='{made(64)}'", f"API_KEY={made(40, mixed)}", f'"password": "{made(24, mixed)}"'] * 5 + [f"sha256 {made(64)} ok"] * 5
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(seen + held)], "doc_id long, text string, source string")
    found = secrets.find_candidates(docs).withColumn("label", secrets.is_likely_real().cast("int"))
    assert all(r.label == int(r.doc_id < 60 or 120 <= r.doc_id < 135) for r in found.collect())
    rows = secrets.scan_secrets(docs, secrets.fit_secret_filter(found.where("doc_id < 120"))).where("doc_id >= 120").collect()
    assert len(rows) == 20 and all(r.is_secret == (r.doc_id < 135) for r in rows)
