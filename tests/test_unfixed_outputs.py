"""Jobs whose exact bytes are free are checked by round trips and brute force."""


from pyspark.sql import functions as F

from dealvault.jobs import feed_jobs, load_jobs
from dealvault.operators import cdc
from dealvault.schemas import BUSINESS_COLUMNS


def test_published_messages_decode_back_to_the_log(spark, small_tables):
    log = load_jobs.table(spark, small_tables, "product_changes_log")
    published = load_jobs.envelope_json(log)
    msgs = published.select(
        "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    recs = cdc.change_records(cdc.classify(msgs))
    got = sorted(
        (tuple(r) for r in recs.select(*BUSINESS_COLUMNS, "operation_type", "change_timestamp").collect()), key=repr
    )
    want = sorted(
        (tuple(r) for r in log.where(F.col("operation_type") != "d")
         .select(*BUSINESS_COLUMNS, "operation_type", "change_timestamp").collect()), key=repr
    )
    assert got == want
    deletes = cdc.delete_records(cdc.classify(msgs)).count()
    assert deletes == log.where(F.col("operation_type") == "d").count()


def test_fingerprint_equal_exactly_when_fields_equal(spark, small_tables):
    fps = load_jobs.record_fingerprint(spark, small_tables).collect()
    by_fp = {}
    for r in fps:
        assert len(r.fingerprint) == 32 and r.fingerprint == r.fingerprint.lower()
        by_fp.setdefault(r.fingerprint, set()).add(tuple(r)[:6])
    assert all(len(v) == 1 for v in by_fp.values())
    assert len(by_fp) == len(fps)


def test_latency_percentiles_within_one_percent_of_rank(spark, small_tables):
    got = {r.partition: r for r in feed_jobs.feed_latency_percentiles(spark, small_tables).collect()}
    recs = feed_jobs.change_records(spark, small_tables).where(F.col("image_timestamp").isNotNull())
    delays = {}
    for r in recs.select("partition", (F.unix_seconds("timestamp") - F.unix_seconds("image_timestamp")).alias("d")).collect():
        delays.setdefault(r.partition, []).append(float(r.d))
    assert set(got) == set(delays)
    for p, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[p].n == n
        for q, v in ((0.5, got[p].p50), (0.95, got[p].p95), (0.99, got[p].p99)):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks, (p, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)
