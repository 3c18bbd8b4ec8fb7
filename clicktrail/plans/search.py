"""Search reports: what people searched for on their way to the site."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.config import SEQ, TARGET, USER
from clicktrail.functions.search import query_text, search_terms
from clicktrail.functions.urls import apply_aliases, contains_text, page_section, path_tokens as tokens_of
from clicktrail.operators.communities import communities
from clicktrail.operators.ranking import share, top_k, top_k_per_group
from clicktrail.plans.paths import top_path_rows
from clicktrail.plans.run import Run

# Runs of a Unicode word character followed by word characters or apostrophes.
TERM_PATTERN = r"(?U)\w[\w']*"
DIGITS_ONLY = r"(?U)^\d+$"

#: Words of a search count as used together up to so many places apart.
REACH = 10


def search_terms_table(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    canonical = apply_aliases(F.col(TARGET), run.alias_rules)
    matched = run.bind(run.valid).select(
        SEQ, TARGET, F.explode(F.filter(run.engines, lambda e: contains_text(canonical, e["engine_host"]))).alias("e")
    )
    return matched.select(
        SEQ, F.col("e.engine_host").alias("engine_host"), search_terms(F.col(TARGET), F.col("e.query_prefix")).alias("terms")
    )


def with_searches(run: Run, journeys: DataFrame) -> DataFrame:
    """Add ``searches``: terms of each url_list entry that contains the main
    engine's host (raw URL), in list order."""
    engine = run.main_engine
    searches = F.transform(
        F.filter(F.col("url_list"), lambda u: contains_text(u, engine["engine_host"])),
        lambda u: search_terms(u, engine["query_prefix"]),
    )
    bound = run.bind(journeys).withColumn("searches", F.coalesce(searches, F.array().cast("array<array<string>>")))
    return run.unbind(bound)


def journey_searches(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return with_searches(run, run.journeys).select(USER, "session_no", "searches")


def top_path_queries(run: Run) -> DataFrame:
    """Every search of the journeys on the most common path, as text."""
    searched = with_searches(run, top_path_rows(run.paths))
    return searched.select(F.explode("searches").alias("terms")).select("terms", query_text(F.col("terms")).alias("query"))


def top_search_queries(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    queries = top_path_queries(Run.of(spark, folder))
    counted = queries.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counted, k, (F.desc("n"), F.asc("query"))).select("rank", "query", "n")


def top_search_words(spark: SparkSession, folder: str | Run, k: int = 20) -> DataFrame:
    words = top_path_queries(Run.of(spark, folder)).select(F.explode("terms").alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counted, k, (F.desc("n"), F.asc("word"))).select("rank", "word", "n")


def search_term_weights(spark: SparkSession, folder: str | Run, k: int = 200) -> DataFrame:
    """Term table behind a word cloud: counts of word tokens of the top
    path's queries, without stop words and pure numbers, weighted by the
    largest count."""
    run = Run.of(spark, folder)
    tokens = top_path_queries(run).select(F.explode(F.regexp_extract_all("query", F.lit(TERM_PATTERN), 0)).alias("term"))
    stop = run.table("stop_words").select(F.col("word").alias("term"))
    kept = tokens.where(~F.col("term").rlike(DIGITS_ONLY)).join(F.broadcast(stop), "term", "left_anti")
    counted = kept.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counted, k, (F.desc("n"), F.asc("term")))
    # The kept terms are the most frequent, so the largest count is among
    # them; a window over at most k rows finds it.
    largest = F.max("n").over(Window.partitionBy())
    return top.select("term", "n", (F.col("n") / largest).alias("weight"))


def search_queries_by_engine(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    run = Run.of(spark, folder)
    urls = run.bind(run.journeys.select(F.explode("url_list").alias("u")))
    per_engine = urls.select(
        "u", F.explode(F.filter(run.engines, lambda e: contains_text(F.col("u"), e["engine_host"]))).alias("e")
    )
    queries = per_engine.select(
        F.col("e.engine_host").alias("engine_host"), query_text(search_terms(F.col("u"), F.col("e.query_prefix"))).alias("query")
    )
    counted = queries.groupBy("engine_host", "query").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counted, ["engine_host"], k, (F.desc("n"), F.asc("query"))).select(
        "engine_host", "rank", "query", "n"
    )


def path_tokens(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    on_site = run.valid.where(contains_text(F.col(TARGET), run.settings.site))
    return on_site.select(SEQ, tokens_of(F.col(TARGET)).alias("tokens"))


def search_landings(spark: SparkSession, folder: str | Run) -> DataFrame:
    """Which search words bring people to which section of the site.

    ``lift`` compares a word's share of the journeys that land in a section with
    its share of all journeys that searched. Each journey counts a word once.
    """
    run = Run.of(spark, folder)
    terms = F.transform(
        run.engines,
        lambda e: F.flatten(
            F.transform(F.filter("url_list", lambda u: contains_text(u, e["engine_host"])), lambda u: search_terms(u, e["query_prefix"]))
        ),
    )
    words = F.array_remove(F.array_distinct(F.flatten(terms)), "")
    searched = run.unbind(run.bind(run.journeys).select(USER, "session_no", words.alias("words")))
    landed = run.kept.where("is_arrival").select(USER, "session_no", page_section(F.col(TARGET), keep_html=False).alias("section"))
    landings = run.stage(searched.where(F.size("words") > 0).join(landed, [USER, "session_no"]), "search_landings")
    pairs = landings.select("section", F.explode("words").alias("word")).groupBy("section", "word")
    pairs = run.stage(pairs.agg(F.count(F.lit(1)).alias("journeys")), "landing_words")
    by_section = landings.groupBy("section").agg(F.count(F.lit(1)).alias("landed"))
    by_word = pairs.groupBy("word").agg(F.sum("journeys").alias("with_word"))
    total = by_section.select(F.sum("landed")).scalar()
    lift = (F.col("journeys") / F.col("landed")) / (F.col("with_word") / total)
    return pairs.join(by_section, "section").join(by_word, "word").select("section", "word", "journeys", lift.alias("lift"))


def search_words(query: Column, stop_words: Column) -> Column:
    """The distinct words of a search that say what it is about, in order."""
    words = F.regexp_extract_all(F.lower(query), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.array_except(F.filter(words, lambda w: ~w.rlike(DIGITS_ONLY)), stop_words))


def word_pairs(searches: DataFrame) -> DataFrame:
    """How often words are searched together, up to ``REACH`` words apart.

    A search spreads a weight of one per word, so long ones don't dominate.
    """
    ahead = searches.select("words", "searches", F.explode(F.sequence(F.lit(1), F.lit(REACH))).alias("ahead"))
    ahead = ahead.where(F.size("words") > F.col("ahead"))
    left = F.slice("words", F.lit(1), F.size("words") - F.col("ahead"))
    right = F.slice("words", F.col("ahead") + 1, F.size("words"))
    pairs = F.zip_with(left, right, lambda a, b: F.struct(F.least(a, b).alias("node"), F.greatest(a, b).alias("other")))
    weight = F.col("searches") / F.least(F.size("words") - 1, F.lit(REACH))
    weighed = ahead.select(F.explode(pairs).alias("p"), weight.alias("weight"))
    return weighed.groupBy("p.node", "p.other").agg(F.sum("weight").alias("weight"))


def themed_searches(searches: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``theme`` to searches, each with its ``query``, ``words`` and count.

    Words searched together form a graph, which is cut into communities. A
    search belongs to the one that most of its words are in; of equals, to that
    with the rarer word. A theme is named after its most searched word, and null
    for a search without telling words.
    """
    linked = communities(word_pairs(searches), stage)
    words = searches.select("searches", F.explode("words").alias("node"))
    known = words.groupBy("node").agg(F.sum("searches").alias("uses")).join(linked, "node", "left")
    known = stage(known.withColumn("community", F.coalesce("community", "node")), "word_themes")
    names = known.groupBy("community").agg(F.max_by("node", F.struct("uses", "node")).alias("theme"))
    held = searches.select("query", F.explode("words").alias("node")).join(known, "node")
    votes = held.groupBy("query", "community").agg(F.count(F.lit(1)).alias("n"), F.min("uses").alias("rarest"))
    chosen = votes.groupBy("query").agg(F.max_by("community", F.struct("n", -F.col("rarest"), "community")).alias("community"))
    return searches.join(chosen.join(names, "community").drop("community"), "query", "left")


def search_themes(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    """What people searched for on the way to the site, by theme.

    One row per theme, the most searched first: its name, number and share of
    searches, and its ``k`` most common words and queries. Searches that say
    nothing, such as empty ones, make up the row without words.
    """
    run = Run.of(spark, folder)
    urls = run.bind(run.journeys.select(F.explode("url_list").alias("u")))
    engine = F.get(F.filter(run.engines, lambda e: contains_text(F.col("u"), e["engine_host"])), 0)
    typed = urls.select("u", engine.alias("e")).where("e IS NOT NULL").select(query_text(search_terms(F.col("u"), F.col("e.query_prefix"))).alias("q"))
    plain = F.trim(F.regexp_replace(F.coalesce(F.try_url_decode("q"), F.col("q")), r"\s+", " "))
    counted = typed.groupBy(plain.alias("query")).agg(F.count(F.lit(1)).alias("searches"))
    stop = run.table("stop_words").select(F.collect_list("word")).scalar()
    listed = counted.withColumn("_stop", stop).withColumn("words", search_words(F.col("query"), F.col("_stop"))).drop("_stop")
    themed = run.stage(themed_searches(run.stage(listed, "searches"), run.stage), "themed_searches")

    def most(rows: DataFrame, item: str) -> DataFrame:
        uses = rows.groupBy("theme", item).agg(F.sum("searches").alias("n"))
        top = top_k_per_group(uses, ["theme"], k, (F.desc("n"), F.asc(item)))
        return top.groupBy(F.col("theme").alias(f"_{item}")).agg(F.array_sort(F.collect_list(F.struct("rank", item)))[item].alias(item))

    total = themed.select(F.sum("searches")).scalar()
    sizes = themed.groupBy("theme").agg(F.sum("searches").alias("searches")).withColumn("percent", share("searches", total))
    words = most(themed.select("theme", "searches", F.explode("words").alias("word")), "word")
    queries = most(themed, "query")
    full = sizes.join(words, F.col("theme").eqNullSafe(F.col("_word")), "left").join(queries, F.col("theme").eqNullSafe(F.col("_query")), "left")
    return full.select("theme", "searches", "percent", F.col("word").alias("words"), F.col("query").alias("queries")).orderBy(F.desc("searches"), "theme")
