"""Shape of the optimized plans: each document and catalog file is decoded once per row."""

from pyspark.sql import functions as F

from feedloom.operators.barrier import computed_once
from feedloom.plans import catalog, contacts, inputs, refresh
from tests.builders import catalog_file, document, lookup, rss, write_tables


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_computed_once_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, [1]), (2, None, [1])], "k int, `a.b` string, c array<int>")
    out = computed_once(df)
    assert out.columns == df.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_filter_stays_above_the_decode(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("no json",)], "s string")
    parsed = computed_once(df.select(F.try_parse_json("s").alias("v")))
    out = parsed.select(F.try_variant_get("v", "$.a", "int").alias("a")).where(F.col("a").isNotNull())
    assert optimized(out).count("parseJson") == 1
    assert [r.a for r in out.collect()] == [1]


def test_jobs_decode_each_input_once(spark):
    # Made-up feeds and documents, only to give the decoders something to plan over.
    folder = write_tables(
        spark,
        catalog_files=[catalog_file("a", name="A", podcastIndexID=1, rssFeed="https://f.example/a")],
        feed_lookups=[lookup(1, 1, {"title": "A", "episodeCount": 3})],
        feed_documents=[document(1, "https://f.example/a", rss("<managingEditor>x@y.example</managingEditor>"))],
    )
    for job in (contacts.distinct_emails, contacts.resolve_authors, contacts.contact_summary,
                contacts.attach_feed_documents, contacts.contact_candidates):
        plan = optimized(job(spark, folder))
        assert plan.count("MapInArrow") == 1, job.__name__
        assert plan.count("parseJson") == 1, job.__name__
    for job in (catalog.read_catalog, refresh.filter_indexed, refresh.feeds):
        assert optimized(job(spark, folder)).count("parseJson") == 1, job.__name__
    assert optimized(inputs.quarantine_report(spark, folder)).count("MapInArrow") == 2
    assert contacts.distinct_emails(spark, folder).collect()[0]["emails"] == ["x@y.example"]


def test_global_rank_over_many_partitions_matches_a_sort(spark):
    import random

    from feedloom.operators.ranking import with_global_rank

    rnd = random.Random(7)
    # Three groups of very different sizes, one of them holding most rows; keys repeat across groups.
    rows = [(g, rnd.randrange(50), i) for i, g in enumerate(rnd.choices(["a", "b", "c"], [80, 15, 5], k=20000))]
    rows.append(("d", 0, 99999))
    # A wide column that the counting side of the ranking does not read: adaptive execution
    # then sizes the two sides' shuffles differently unless the ranked rows are stored once.
    df = (spark.createDataFrame(rows, "g string, k int, id int")
          .withColumn("payload", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8)))
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    old = {key: spark.conf.get(key) for key in keys}
    for key, value in zip(keys, ("13", "64k", "1")):
        spark.conf.set(key, value)
    try:
        order = [F.col("g"), F.col("k"), F.col("id")]
        flat = {r["id"]: (r["rank"], r["n"], len(r["payload"]))
                for r in with_global_rank(df, order, "rank", total="n").collect()}
        grouped = {r["id"]: (r["rank"], r["n"], len(r["payload"]))
                   for r in with_global_rank(df, order, "rank", total="n", within=["g"]).collect()}
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    ordered = sorted(rows)
    assert flat == {row[2]: (i + 1, len(rows), 512) for i, row in enumerate(ordered)}
    want, seen = {}, {}
    sizes = {g: sum(1 for r in rows if r[0] == g) for g in "abcd"}
    for row in ordered:
        seen[row[0]] = seen.get(row[0], 0) + 1
        want[row[2]] = (seen[row[0]], sizes[row[0]], 512)
    assert grouped == want


def test_ranking_without_a_checkpoint_folder_writes_a_table(spark, monkeypatch):
    from feedloom import storage
    from feedloom.operators.ranking import with_global_rank

    monkeypatch.setattr(storage, "has_checkpoint_dir", lambda session: False)
    df = spark.createDataFrame([(k % 7, k) for k in range(500)], "g int, id int")
    ranked = with_global_rank(df, [F.col("g"), F.col("id")], "rank", within=["g"])
    files = ranked.inputFiles()
    assert files and all("/feedloom/materialized/" in f for f in files)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    assert got == {k: k // 7 + 1 for k in range(500)}


def test_scans_read_only_the_columns_a_job_uses(spark):
    import re

    from tests.builders import episode

    folder = write_tables(spark, episode_items=[episode(1, 1, 100)],
                          catalog_files=[catalog_file("a", name="A", podcastIndexID=1)],
                          feed_lookups=[lookup(1, 1, {"artwork": "https://img.example/a.png"})])

    def read_schemas(df):
        return re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().executedPlan().toString())

    for schema in read_schemas(refresh.latest_episode(spark, folder)):
        assert "description" not in schema and "title" not in schema
    schemas = read_schemas(refresh.resolve_covers(spark, folder))
    assert any("download_id" in s for s in schemas)
    assert not any("content:binary" in s for s in schemas)


def test_links_of_submissions_are_not_sent_to_every_task(spark):
    from feedloom.operators.submissions import known_records

    # Made up: two records with one feed and a hundred with another.
    rows = [(f"r{k}", 0, "a" if k < 2 else "b", k) for k in range(102)]
    history = (spark.createDataFrame(rows, "record_key string, index_id long, rss_feed string, at long")
               .select("record_key", "index_id", "rss_feed", F.timestamp_seconds("at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")))
    found = known_records(history.withColumnRenamed("valid_from", "submitted_at"), history)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.record_key: r.duplicate_of for r in found.collect()} == {"r1": "r0"} | {
        f"r{k}": min(f"r{i}" for i in range(2, k)) for k in range(3, 102)}
