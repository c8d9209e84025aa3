"""Licences named in documents: passages compared with templates by the Dice coefficient over word bigrams.

Passages are a text's lines and its paragraphs, in lower case and without punctuation. A template is compared with
the whole passage and with each stretch of its own length, so a notice is also found in the middle of a line. A whole
passage of a bigrams can reach a coefficient t with a template of b only if a lies between b * t / (2 - t) and
b * (2 - t) / t.

Few documents hold a notice. Any match must share so many of a template's bigrams that some of them hold one of its
telling words, so only texts with such a word are split at all, and only bigrams that a template has are shuffled. The
best stretch is found by a running count over the places of shared bigrams. All steps are column expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.license_templates import LICENSE_TEMPLATES
from fieldbook.sources.tables import read_table

LEAST_DICE = 0.8


def plain(text: Column) -> Column:
    """Lower case words separated by one space; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def words_of(passage: Column) -> Column:
    return F.filter(F.split(passage, r"[ \n]+"), lambda w: w != "")


def bigrams_of(words: Column) -> Column:
    """Neighbouring words, repeats included; none for a single word. The words are bound, so that a text is split once."""
    def join(w: Column) -> Column:
        pairs = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, F.lit(1), pairs), F.slice(w, F.lit(2), pairs), lambda a, b: F.concat(a, F.lit(" "), b))

    return F.get(F.transform(F.array(words), join), F.lit(0))


def template_bigrams(spark: SparkSession, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """A row for each bigram of each template: how often it has it, and the sizes that a passage may have."""
    rows = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text")) for i, (name, text) in enumerate(templates)))
    found = spark.range(1).select(F.inline(rows)).withColumn("bigrams", bigrams_of(words_of(plain(F.col("text")))))
    size = F.size("bigrams")
    return (
        found.select("template", "license", size.alias("own_size"), F.ceil(size * least / (2 - least)).alias("smallest"),
                     F.floor(size * (2 - least) / least).alias("largest"), F.explode("bigrams").alias("bigram"))
        .groupBy("template", "license", "own_size", "smallest", "largest", "bigram").agg(F.count("*").alias("own_times"))
    )


def telling_words(known: DataFrame, least: float) -> list[str]:
    """Words of which every match with a template holds at least one: the longest, as long words are rarer."""
    bigrams: dict = {}
    for row in known.collect():  # the templates' own bigrams
        needed = math.ceil(least * (row["smallest"] + row["own_size"]) / 2 - 1e-9)
        bigrams.setdefault((row["template"], needed), []).extend([row["bigram"].split(" ")] * row["own_times"])
    chosen: set[str] = set()
    for (_, needed), pairs in sorted(bigrams.items()):
        while len(left := [pair for pair in pairs if not chosen & set(pair)]) >= needed:
            chosen.add(max((word for pair in left for word in pair), key=lambda w: (len(w), w)))
    return sorted(chosen)


def best_stretch(hits: DataFrame, keys: list[str]) -> DataFrame:
    """The most bigrams that a stretch of the template's length shares with it, for each passage and template.

    A hit counts in the stretches that hold it but not so many earlier hits of its bigram that the template has no more of
    it: their starts are an interval. The most intervals that overlap anywhere are the answer.
    """
    ends = F.array(F.struct(F.greatest("back", F.col("place") - F.col("own_size")).alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("place").alias("at"), F.lit(-1).alias("step")))
    events = hits.select(*keys, F.inline(ends))
    running = events.withColumn("open", F.sum("step").over(Window.partitionBy(*keys).orderBy("at")))
    return running.groupBy(*keys).agg(F.max("open").alias("stretch"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """The licences that each document names: its id, ``license``, ``dice`` of the best match, ``passages`` that match.

    A paragraph that only holds a notice counts as a passage if none of the document's lines matches.
    Documents without a licence have no row. Rows that repeat an id count as one document; null texts name nothing, and an
    empty table gives an empty one. Other columns are ignored.
    The templates are sent to all executors, so they must be a list that fits in memory.
    """
    known = template_bigrams(docs.sparkSession, templates or LICENSE_TEMPLATES, least)
    words = telling_words(known, least)
    # An array of one text, so that it is put in lower case once and not for each word.
    telling = F.exists(F.array(F.lower(F.col(text))), lambda t: reduce(Column.__or__, [t.contains(word) for word in words]))
    texts = docs.where(telling).select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), plain(F.col(text)).alias("content"))
    split = texts.select("_id", "_row", F.array_distinct(F.split("content", "\n")).alias("lines"), F.split("content", r"\n ?\n").alias("paragraphs"))
    passages = split.select("_id", "_row", F.size("lines").alias("lines"), F.posexplode(F.array_distinct(F.concat("lines", "paragraphs"))).alias("passage", "line"))
    words = passages.select("_id", "_row", "passage", (F.col("passage") < F.col("lines")).alias("is_line"), words_of(F.col("line")).alias("words"))
    pairs = words.select("_id", "_row", "passage", "is_line", (F.size("words") - 1).alias("size"), F.posexplode(bigrams_of(F.col("words"))).alias("place", "bigram"))
    shared = pairs.join(F.broadcast(known), "bigram").where(F.col("size") >= F.col("smallest"))

    keys = ["_id", "_row", "passage", "is_line", "template", "license", "size", "own_size", "smallest", "largest"]
    same = Window.partitionBy(*keys, "bigram").orderBy("place")
    most = known.agg(F.max("own_times")).first()[0]
    back = F.coalesce(*[F.when(F.col("own_times") == n, F.lag("place", n).over(same)) for n in range(1, most + 1)], F.lit(-1))
    hits = shared.withColumn("nth", F.row_number().over(same)).withColumn("back", back)
    # Both ways to match need as many shared bigrams as the smallest passage has.
    hits = hits.withColumn("all", F.count("*").over(Window.partitionBy(*keys))).where(F.col("all") * 2 >= least * (F.col("smallest") + F.col("own_size")))
    common = hits.groupBy(*keys).agg(F.count_if(F.col("nth") <= F.col("own_times")).alias("common"))
    whole = F.when(F.col("size") <= F.col("largest"), 2 * F.col("common") / (F.col("size") + F.col("own_size"))).otherwise(0.0)
    scored = common.join(best_stretch(hits, keys), keys).withColumn("whole", whole)
    stretch = F.col("stretch") / F.col("own_size")
    scored = scored.withColumn("dice", F.greatest("whole", F.when(stretch >= least, stretch).otherwise(0.0))).where(F.col("dice") >= least)
    own = F.count_distinct(F.when(F.col("is_line") | (F.col("whole") >= least), F.struct("_row", "passage")))
    return scored.groupBy(F.col("_id").alias(id_col), "license").agg(F.max("dice").alias("dice"), F.greatest(own, F.lit(1)).alias("passages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names."""
    return scan_licenses(read_table(spark, folder, "documents"))
