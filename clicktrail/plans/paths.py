"""Path reports: which host sequences lead to the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import REFERRER, TARGET, USER
from clicktrail.functions.arrays import path_text
from clicktrail.functions.search import search_terms
from clicktrail.functions.times import week_start
from clicktrail.functions.urls import apply_aliases, contains_text, url_authority
from clicktrail.operators import journeys as J
from clicktrail.operators.quantiles import exact_quantiles
from clicktrail.operators.ranking import share, top_k, top_k_per_group
from clicktrail.operators.sequences import frequent_sequences
from clicktrail.plans.run import Run

def path_order():
    """Most journeys first; ties to the smaller path text (code point order)."""
    return (F.desc("journeys"), F.asc("path_text"))


def path_counts(paths: DataFrame) -> DataFrame:
    """Journeys per path and the path's percent of all journeys."""
    total = paths.select(F.count(F.lit(1))).scalar()
    grouped = paths.groupBy("path").agg(F.count(F.lit(1)).alias("journeys"))
    return grouped.select("path", path_text(F.col("path")).alias("path_text"), "journeys",
                          share("journeys", total).alias("percent"))


def ranked_paths(paths: DataFrame, k: int) -> DataFrame:
    return top_k(path_counts(paths), k, path_order()).select("rank", "path", "path_text", "journeys", "percent")


def top_paths(spark: SparkSession, folder: str | Run, k: int = 5) -> DataFrame:
    return ranked_paths(Run.of(spark, folder).paths, k)


def top_path_rows(paths: DataFrame) -> DataFrame:
    """Journeys whose path equals the most common path."""
    top = ranked_paths(paths, 1).select("path").scalar()
    return paths.where(F.col("path") == top)


def top_path_journeys(spark: SparkSession, folder: str | Run) -> DataFrame:
    return top_path_rows(Run.of(spark, folder).paths).select(USER, "session_no", "path_text", "url_list")


def relevant_host_set(paths: DataFrame, k: int = 10) -> DataFrame:
    return ranked_paths(paths, k).select(F.explode("path").alias("host")).distinct()


def relevant_hosts(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    return relevant_host_set(Run.of(spark, folder).paths, k)


def longest(paths: DataFrame, k: int = 1) -> DataFrame:
    ranked = paths.withColumn("path_length", F.size("path").cast("int"))
    order = (F.desc("path_length"), F.asc(USER), F.asc("session_no"))
    return top_k(ranked, k, order).select(
        "rank", USER, "session_no", "path_length", "path_text", "duration", "url_list"
    )


def longest_journeys(spark: SparkSession, folder: str | Run, k: int = 1) -> DataFrame:
    return longest(Run.of(spark, folder).paths, k)


def journey_steps(run: Run) -> DataFrame:
    """The longest journey's URLs, each paired with every relevant host its
    alias-cleaned text contains; ``key`` is the smallest such host and
    search engines add the URL's search terms."""
    journey = longest(run.paths, 1).where(F.col("rank") == 1)
    relevant = relevant_host_set(run.paths).select(F.array_sort(F.collect_list("host")).alias("h"))
    hosts = relevant.scalar()
    steps = run.bind(journey.select(F.posexplode("url_list").alias("position", "url"))).withColumn("_relevant", hosts)
    cleaned = apply_aliases(F.col("url"), run.alias_rules)
    matched = steps.withColumn("_hosts", F.filter(F.col("_relevant"), lambda h: contains_text(cleaned, h)))
    matched = matched.where(F.size("_hosts") > 0).withColumn("key", F.array_min("_hosts"))
    engine = F.get(F.filter(run.engines, lambda e: e["engine_host"] == F.col("key")), 0)
    info = F.when(engine.isNotNull(), search_terms(F.col("url"), engine["query_prefix"]))
    annotated = run.unbind(matched.withColumn("additional_info", info))
    return annotated.select(
        F.col("position").cast("int").alias("position"),
        "url",
        "key",
        "additional_info",
        F.explode("_hosts").alias("_matched"),
    ).drop("_matched")


def longest_journey_steps(spark: SparkSession, folder: str | Run) -> DataFrame:
    return journey_steps(Run.of(spark, folder))


def step_host_counts(spark: SparkSession, folder: str | Run) -> DataFrame:
    return journey_steps(Run.of(spark, folder)).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def last_steps(spark: SparkSession, folder: str | Run, n: int = 5) -> DataFrame:
    steps = journey_steps(Run.of(spark, folder))
    return top_k(steps, n, (F.desc("position"),)).select("rank", "position", "url", "key", "additional_info")


def path_transitions(spark: SparkSession, folder: str | Run) -> DataFrame:
    paths = Run.of(spark, folder).paths
    pairs = F.filter(
        F.transform(F.col("path"), lambda x, i: F.struct(F.get(F.col("path"), i - 1).alias("from_host"), x.alias("to_host"))),
        lambda s, i: i > 0,
    )
    per_journey = paths.select(USER, "session_no", F.explode(pairs).alias("p")).groupBy(
        USER, "session_no", F.col("p.from_host").alias("from_host"), F.col("p.to_host").alias("to_host")
    ).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_journey.groupBy("from_host", "to_host").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("journeys")
    )
    total = grouped.select(F.sum("transitions")).scalar()
    return grouped.withColumn("share", F.col("transitions") / total)


def top_paths_per_group(grouped: DataFrame, group: str, k: int) -> DataFrame:
    """The k most common paths of each group, with their share of the group.

    The totals are summed apart, so each task cuts to k paths before the
    shuffle. Null is a group like any other.
    """
    totals = grouped.groupBy(F.col(group).alias("_group")).agg(F.sum("journeys").alias("_total"))
    ranked = top_k_per_group(grouped, [group], k, path_order())
    return ranked.join(totals, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, "rank", "path_text", "journeys", share("journeys", F.col("_total")).alias("percent")
    )


def top_paths_by_platform(spark: SparkSession, folder: str | Run, k: int = 5) -> DataFrame:
    paths = Run.of(spark, folder).paths
    per_platform = paths.select(F.explode_outer(F.array_distinct("platforms")).alias("platform"), "path")
    grouped = per_platform.groupBy("platform", "path").agg(F.count(F.lit(1)).alias("journeys"))
    grouped = grouped.withColumn("path_text", path_text(F.col("path")))
    return top_paths_per_group(grouped, "platform", k)


def journey_length_distribution(spark: SparkSession, folder: str | Run) -> DataFrame:
    paths = Run.of(spark, folder).paths
    total = paths.select(F.count(F.lit(1))).scalar()
    return (
        paths.groupBy(F.size("path").cast("int").alias("path_length"), F.size("url_list").cast("int").alias("list_length"))
        .agg(F.count(F.lit(1)).alias("journeys"))
        .withColumn("percent", share("journeys", total))
    )


def weekly_top_paths(spark: SparkSession, folder: str | Run, k: int = 5) -> DataFrame:
    paths = Run.of(spark, folder).paths
    grouped = paths.groupBy(week_start("arrival_time").alias("week"), "path").agg(F.count(F.lit(1)).alias("journeys"))
    grouped = grouped.withColumn("path_text", path_text(F.col("path")))
    return top_paths_per_group(grouped, "week", k)


def journey_duration_quantiles(spark: SparkSession, folder: str | Run, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    journeys = Run.of(spark, folder).journeys
    found = exact_quantiles(journeys, "duration", qs)
    listed = F.arrays_zip(F.lit(list(qs)).alias("q"), F.col("quantiles").alias("value"))
    return found.select("n", F.inline(listed)).select("q", "value", "n")


def split_rule_comparison(spark: SparkSession, folder: str | Run, limits=(900, 1800, 3600, 86400)) -> DataFrame:
    run = Run.of(spark, folder)
    kept = run.kept
    whole = run.with_paths(J.pack_journeys(kept.withColumn("subsession_no", F.lit(0).cast("bigint")))).select(USER, "session_no", F.col("path_text").alias("_whole"))
    whole = run.stage(whole, "unsplit_paths")
    rows = []
    for limit in limits:
        sub = J.subsessions(kept, J.fixed_gap_breaks(limit))
        paths = run.stage(run.with_paths(J.pack_journeys(J.last_subsession_clicks(sub))), f"paths_gap_{limit}")
        top = ranked_paths(paths, 1).select("path_text").scalar()
        compared = paths.join(whole, [USER, "session_no"], "left")
        rows.append(
            compared.agg(
                F.count(F.lit(1)).alias("journeys"),
                F.avg(F.size("path").cast("double")).alias("mean_path_length"),
                F.sum(F.when(~F.col("path_text").eqNullSafe(F.col("_whole")), 1).otherwise(0)).cast("bigint").alias("changed"),
            ).select(F.lit(limit).cast("bigint").alias("gap_limit"), "journeys", "mean_path_length", "changed",
                     top.alias("top_path_text"))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def arrival_sources(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    arrivals = run.bind(run.kept.where("is_arrival"))
    total = arrivals.select(F.count(F.lit(1))).scalar()
    source = apply_aliases(url_authority(F.col(REFERRER)), run.alias_rules)
    return arrivals.groupBy(source.alias("source_host")).agg(F.count(F.lit(1)).alias("arrivals")).withColumn(
        "percent", share("arrivals", total)
    )


def search_arrival_share(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    paths = run.paths
    total = paths.select(F.count(F.lit(1))).scalar()
    used = run.bind(paths).select(
        F.transform(F.filter(run.engines, lambda e: F.array_contains(F.col("path"), e["engine_host"])),
                    lambda e: e["engine_host"]).alias("_used")
    )
    per_engine = used.select(F.explode("_used").alias("engine_host")).groupBy("engine_host").agg(
        F.count(F.lit(1)).alias("journeys")
    )
    engines = run.table("search_engines").select("engine_host")
    listed = engines.join(per_engine, "engine_host", "left").select(
        "engine_host", F.coalesce("journeys", F.lit(0)).cast("bigint").alias("journeys")
    )
    none = used.where(F.size("_used") == 0).agg(F.count(F.lit(1)).alias("journeys")).select(
        F.lit(None).cast("string").alias("engine_host"), "journeys"
    )
    return listed.unionByName(none).withColumn("percent", share("journeys", total))


def host_transitions(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    rules = run.alias_rules
    clicks = run.bind(run.valid).select(
        USER,
        apply_aliases(url_authority(F.col(REFERRER)), rules).alias("from_host"),
        apply_aliases(url_authority(F.col(TARGET)), rules).alias("to_host"),
    )
    return clicks.groupBy("from_host", "to_host").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct(USER).alias("users")
    )


def frequent_host_sequences(spark: SparkSession, folder: str | Run, percent: float = 1) -> DataFrame:
    """Sequences of sites that many journeys share, whatever lies between."""
    run = Run.of(spark, folder)
    total = run.paths.select(F.count(F.lit(1))).scalar()
    found = frequent_sequences(run.paths, "path", percent, run.stage).withColumnRenamed("lists", "journeys")
    return found.select(
        F.col("sequence").alias("hosts"),
        path_text(F.col("sequence")).alias("hosts_text"),
        F.size("sequence").alias("length"),
        "journeys",
        share("journeys", total).alias("percent"),
    )


def source_attribution(spark: SparkSession, folder: str | Run) -> DataFrame:
    """Credit for journeys by site passed on the way: first, last and equal shares.

    Every journey gives one credit in each way; one that touched no other site
    gives it to host null. Equal paths are credited together, so the number of
    rows that hosts gather doesn't grow with the number of journeys.
    """
    run = Run.of(spark, folder)
    site_host = run.settings.site.split("//", 1)[-1]
    touches = F.filter("path", lambda h: ~contains_text(h, site_host))
    paths = run.paths.groupBy(touches.alias("touches")).agg(F.count(F.lit(1)).alias("n"))
    touched = paths.select("touches", "n", F.posexplode_outer("touches").alias("i", "host"))
    credit = touched.select(
        "host",
        F.when(F.coalesce("i", F.lit(0)) == F.array_position("touches", F.col("host")) - 1, F.col("n")).alias("journeys"),
        F.when(F.coalesce("i", F.lit(0)) == 0, F.col("n")).alias("first"),
        F.when(F.coalesce("i", F.lit(0)) == F.greatest(F.size("touches"), F.lit(1)) - 1, F.col("n")).alias("last"),
        (F.col("n") / F.greatest(F.size("touches"), F.lit(1))).alias("part"),
    )
    return credit.groupBy("host").agg(
        F.coalesce(F.sum("journeys"), F.sum("first")).alias("journeys"),
        F.coalesce(F.sum("first"), F.lit(0)).cast("bigint").alias("first_touch"),
        F.coalesce(F.sum("last"), F.lit(0)).cast("bigint").alias("last_touch"),
        F.sum("part").alias("equal_share"),
    )
