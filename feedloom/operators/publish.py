"""Rendering the catalog as a Markdown directory and as an OPML subscription list.

Documents are produced as ordered lines: every line carries the keys that place it, and
a range-partitioned global sort on those keys writes part files whose concatenation in
name order is the document. Ranks come from ``with_global_rank``, never from a window
without partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import STATUS_ICONS, freshness, long_date, rfc1123_utc
from feedloom.functions.text import escape_listing, escape_xml, sort_key, store_url, tag_list
from feedloom.operators.ranking import with_global_rank

_TOC_HEADINGS = {"active": "* [Podcasts](#podcasts) (%d podcasts)",
                 "archived": "* [Archived podcasts](#archived-podcasts) (%d podcasts)"}

# Fixed lines of the OPML document around the outlines.
_OPML_HEAD = ['<?xml version="1.0" encoding="UTF-8"?>', '<opml version="2.0">', "<head>",
              "<title>%s</title>", "<dateCreated>%s</dateCreated>", "<ownerName>%s</ownerName>",
              "<ownerEmail>%s</ownerEmail>", "</head>", "<body>"]
_OPML_TAIL = ["</body>", "</opml>"]


def section(archive: Column) -> Column:
    """'archived' for a stored archive flag, else 'active'. The flag is never recomputed."""
    return F.when(archive, F.lit("archived")).otherwise(F.lit("active"))


def assign_section(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("section", section(F.col("archive")))


def section_counts(catalog: DataFrame) -> DataFrame:
    """Exactly two rows, 'active' and 'archived', with their sizes (0 for an empty section)."""
    counts = catalog.agg(F.count_if(~F.col("archive")).alias("active"),
                         F.count_if(F.col("archive")).alias("archived"))
    return counts.select(F.expr("stack(2, 'active', active, 'archived', archived) as (section, n)"))


def sort_by_name(catalog: DataFrame) -> DataFrame:
    """Add section, sort_key and rank (from 1 within the section, by sort_key then record_key)."""
    keyed = assign_section(catalog).withColumn("sort_key", sort_key(F.col("name")))
    return with_global_rank(keyed, [F.col("section"), F.col("sort_key"), F.col("record_key")], "rank",
                            within=["section"])


def toc_headings(catalog: DataFrame) -> DataFrame:
    """(section, text): the heading of each section with its size, both sections always present."""
    heading = F.when(F.col("section") == "active", F.format_string(_TOC_HEADINGS["active"], "n")) \
        .otherwise(F.format_string(_TOC_HEADINGS["archived"], "n"))
    return section_counts(catalog).select("section", heading.alias("text"))


def toc_link() -> Column:
    """The table-of-contents line of a record: its escaped name linking to its slug anchor."""
    return F.format_string("  * [%s](#%s)", escape_listing(F.col("name")), F.col("slug"))


def render_toc(catalog: DataFrame) -> DataFrame:
    """Table-of-contents lines: a heading per section with its count (seq 0), then a link per record (seq = rank)."""
    headings = toc_headings(catalog).select("section", F.lit(0).cast("bigint").alias("seq"),
                                            F.lit(None).cast("string").alias("record_key"), "text")
    links = sort_by_name(catalog.select("record_key", "name", "slug", "archive")).select("section", F.col("rank").cast("bigint").alias("seq"), "record_key",
                                         toc_link().alias("text"))
    return headings.unionByName(links)


def entry_lines(as_of: int) -> Column:
    """The lines of one record's Markdown block, optional lines left out."""
    name = escape_listing(F.col("name"))
    status = freshness(F.col("latest_published"), as_of)
    icon = F.when(status == "green", F.lit(STATUS_ICONS["green"])) \
        .when(status == "yellow", F.lit(STATUS_ICONS["yellow"])).otherwise(F.lit(STATUS_ICONS["red"]))
    link = store_url(F.col("itunes_id"))
    weekly = F.col("weekly_downloads_avg")
    lines = F.array(
        F.format_string('<h3 id="%s">%s</h3>', F.col("slug"), name),
        F.when(F.col("image") != "",
               F.format_string('<img align="right" width="215" height="215" src="./generated/%s" />', F.col("image"))),
        F.col("description"),
        F.when(F.col("episode_count") > 0, F.format_string("* Number of published episodes: %d", F.col("episode_count"))),
        F.when(F.col("latest_published") > 0,
               F.format_string("* Last episode published: %s %s", icon, long_date(F.col("latest_published")))),
        F.when(weekly.getField("updated") != "",
               F.format_string("* Weekly downloads (avg): %d (updated: %s)", weekly.getField("value"),
                               weekly.getField("updated"))),
        F.format_string("* [%s Website](%s)", name, F.col("website")),
        F.when(F.col("spotify") != "", F.format_string("* [%s @ Spotify](%s)", name, F.col("spotify"))),
        F.when(link.isNotNull(), F.format_string("* [%s @ Apple Podcasts](%s)", name, link)),
        F.format_string("* [%s Podcast RSS](%s)", name, F.col("rss_feed")),
        F.when(F.coalesce(F.size("tags"), F.lit(0)) > 0, F.concat(F.lit("* Tags: "), tag_list(F.col("tags")))),
    )
    return F.filter(lines, lambda x: x.isNotNull())


def render_entries(catalog: DataFrame, as_of: int, layout: Column | None = None) -> DataFrame:
    """One Markdown block per record as numbered lines (record_key, seq, text).

    ``layout`` may replace the block with any array<string> column expression.
    """
    lines = entry_lines(as_of) if layout is None else layout
    return (catalog.select("record_key", F.posexplode_outer(lines).alias("seq", "text"))
            .where(F.col("seq").isNotNull())
            .select("record_key", F.col("seq").cast("int").alias("seq"), "text"))


def publish_directory(catalog: DataFrame, as_of: int, layout: Column | None = None) -> DataFrame:
    """All lines of the Markdown directory: table of contents (part 0), then entry blocks (part 1).

    Lines carry (part, section, sort_key, record_key, seq); sorting by those keys gives
    the document, so no ranks are needed. Each record's link and entry lines come out of
    one projection of the catalog; the two headings come from one aggregate.
    """
    keyed = assign_section(catalog).withColumn("sort_key", sort_key(F.col("name")))
    headings = toc_headings(catalog).select(
        F.lit(0).alias("part"), "section", F.lit(None).cast("string").alias("sort_key"),
        F.lit(None).cast("string").alias("record_key"), F.lit(0).alias("seq"), "text")
    lines = F.coalesce(entry_lines(as_of) if layout is None else layout, F.array().cast("array<string>"))
    per_record = F.concat(
        F.array(F.struct(F.lit(0).alias("part"), F.lit(0).alias("seq"), toc_link().alias("text"))),
        F.transform(lines, lambda text, i: F.struct(F.lit(1).alias("part"), i.alias("seq"), text.alias("text"))))
    body = keyed.select("section", "sort_key", "record_key", F.inline_outer(per_record))
    return headings.unionByName(body.select("part", "section", "sort_key", "record_key", "seq", "text"))


def directory_order() -> list[Column]:
    """Order of the directory lines: part, section, name order, record, line number."""
    return [F.col("part"), F.col("section"), F.col("sort_key").asc_nulls_first(),
            F.col("record_key").asc_nulls_first(), F.col("seq")]


def project_outlines(catalog: DataFrame) -> DataFrame:
    """Subscription-list fields of every record, archived ones included, unescaped."""
    return catalog.select("record_key", F.col("name").alias("title"), F.col("name").alias("text"),
                          F.lit("rss").alias("type"), F.col("rss_feed").alias("xml_url"),
                          F.col("website").alias("html_url"))


def render_opml(outlines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One '<outline .../>' element per record with an explicit closing tag, attributes escaped.

    ``keep`` names further columns of ``outlines`` to pass through.
    """
    text = F.format_string('<outline title="%s" text="%s" type="%s" xmlUrl="%s" htmlUrl="%s"></outline>',
                           escape_xml(F.col("title")), escape_xml(F.col("text")), escape_xml(F.col("type")),
                           escape_xml(F.col("xml_url")), escape_xml(F.col("html_url")))
    return outlines.select("record_key", *keep, text.alias("text"))


def _xml_text(s: str) -> str:
    for old, new in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;"),
                     ("\t", "&#x9;"), ("\n", "&#xA;"), ("\r", "&#xD;")]:
        s = s.replace(old, new)
    return s


def publish_opml(catalog: DataFrame, as_of: int, title: str, owner_name: str, owner_email: str) -> DataFrame:
    """The OPML 2.0 document as numbered lines (seq, record_key, text): head, outlines by name, tail."""
    spark = catalog.sparkSession
    projected = project_outlines(catalog).withColumn("sort_key", sort_key(F.col("title")))
    outlines = render_opml(projected, keep=("sort_key",))
    ranked = with_global_rank(outlines, [F.col("sort_key"), F.col("record_key")], "rank")
    n_head = len(_OPML_HEAD)
    head_values = [None, None, None, _xml_text(title), None, _xml_text(owner_name), _xml_text(owner_email),
                   None, None]
    head_rows = []
    for i, (line, value) in enumerate(zip(_OPML_HEAD, head_values)):
        head_rows.append((i, line % value if value is not None else line))
    head = spark.createDataFrame(head_rows, "seq bigint, text string")
    head = head.select("seq", F.lit(None).cast("string").alias("record_key"),
                       F.when(F.col("seq") == 4, F.format_string(_OPML_HEAD[4], rfc1123_utc(as_of)))
                       .otherwise(F.col("text")).alias("text"))
    body = ranked.select((F.col("rank") + n_head - 1).cast("bigint").alias("seq"), "record_key", "text")
    total = catalog.agg(F.count(F.lit(1)).alias("_n"))
    tail = total.select(F.explode(F.array(*[F.struct((F.col("_n") + n_head + i).cast("bigint").alias("seq"),
                                                     F.lit(line).alias("text"))
                                            for i, line in enumerate(_OPML_TAIL)])).alias("t")) \
        .select("t.seq", F.lit(None).cast("string").alias("record_key"), "t.text")
    return head.unionByName(body).unionByName(tail)
