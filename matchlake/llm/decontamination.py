"""Benchmark leaks found by template, so that re-parameterised questions are caught too.

Numbers, names and units become typed placeholders. A document that shares enough template windows
with a benchmark item, in the same order and distance, is a candidate. What stands in the slots
decides: each value of the item must correspond to one value in the document ("3 apples ... 3" to
"5 apples ... 5"), as it does in a copy and in the same question with other values.

All steps are DataFrame operations in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import written

WINDOW = 8
# Words, numbers with their separators, and sentence ends, after which a common word has a capital.
TOKEN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,:/]\p{N}+)*|[.!?]+|[%$€£°]"
# Units by symbol, and by name, which stands for its plural too.
UNIT_SYMBOLS = ("mm", "cm", "m", "km", "mg", "g", "kg", "lb", "lbs", "oz", "ml", "l", "mph", "ft", "%", "$", "€", "£", "°")
UNIT_NAMES = ("millimeter", "millimetre", "centimeter", "centimetre", "meter", "metre", "kilometer", "kilometre", "inch",
              "yard", "mile", "milligram", "gram", "kilogram", "ounce", "pound", "ton", "tonne", "milliliter", "millilitre",
              "liter", "litre", "gallon", "second", "minute", "hour", "day", "week", "month", "year", "cent", "dollar",
              "euro", "degree")
UNITS = (*UNIT_SYMBOLS, *UNIT_NAMES, *(name + "s" for name in UNIT_NAMES), "inches", "foot", "feet", "percent")
SLOTS = ("<number>", "<name>", "<unit>")
# Words that often begin a sentence or question, where their capital makes no name of them.
OPENERS = ("a", "after", "all", "an", "and", "another", "are", "as", "at", "because", "before", "both", "but", "by",
           "calculate", "can", "compute", "consider", "could", "did", "do", "does", "during", "each", "either", "every",
           "explain", "find", "for", "from", "given", "had", "has", "have", "he", "her", "here", "his", "how", "however",
           "i", "if", "in", "is", "it", "its", "let", "many", "most", "my", "no", "not", "now", "of", "on", "one", "only",
           "or", "our", "she", "should", "since", "so", "some", "sort", "suppose", "that", "the", "their", "then", "there",
           "these", "they", "this", "those", "to", "today", "two", "under", "until", "was", "we", "were", "what", "when",
           "where", "which", "while", "who", "whose", "why", "will", "with", "would", "write", "yes", "you", "your")
# Alignments that differ by up to this many tokens are added up, since a value can have more words.
NEAR = 2
# Benchmark windows are sent to every task up to this many rows of about 40 bytes, else shuffled.
BROADCAST_ROWS = 1_000_000


def _templates(tokens: str) -> Column:
    """The canonical form of each token in the array column ``tokens``."""
    def canonical(token: Column, i: Column) -> Column:
        low = F.lower(token)
        inside = (i > 0) & ~F.get(tokens, i - 1).rlike(r"^[.!?]")
        named = token.rlike(r"^\p{Lu}\p{Ll}") & (inside | ~low.isin(*OPENERS))
        return (F.when(token.rlike(r"^\p{N}"), F.lit("<number>")).when(low.isin(*UNITS), F.lit("<unit>"))
                .when(named, F.lit("<name>")).when(token.rlike(r"^[.!?]"), F.lit(".")).otherwise(low))
    return F.transform(tokens, canonical)


def _tokens(texts: DataFrame) -> DataFrame:
    """Add ``tokens`` and their ``template``. A name of several words is one token."""
    openers = "|".join(word.capitalize() for word in OPENERS)
    name = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{openers})(?![\p{{L}}\p{{M}}]))[\p{{L}}\p{{M}}]+"
    return (texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(f"{name}(?: {name})*|{TOKEN}"), F.lit(0)))
            .withColumn("template", _templates("tokens")))


def _windows(tokens: str, length: int = WINDOW) -> Column:
    """Hashes of all windows of ``length`` in the array column ``tokens``, in order."""
    last = F.size(tokens) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(F.slice(tokens, i + 1, length))))


def _indexed(items: DataFrame) -> DataFrame:
    """The windows of all items: ``question``, ``at``, ``length``, ``exact`` and ``window``.

    A window with few words besides its slots is common in other texts, so it is ``exact``: its
    tokens are hashed as they are. So is an item shorter than a window, as a whole.
    """
    words = F.size(F.filter(F.slice("template", F.col("at") + 1, WINDOW), lambda t: ~t.isin(*SLOTS, ".")))
    long = (items.where(F.size("template") >= WINDOW)
            .select("question", "tokens", "template", F.posexplode(_windows("template")).alias("at", "window"))
            .withColumn("exact", words < WINDOW // 2)
            .select("question", "at", F.lit(WINDOW).alias("length"), "exact", F.when(
                F.col("exact"), F.xxhash64(F.slice("tokens", F.col("at") + 1, WINDOW))).otherwise(F.col("window")).alias("window")))
    short = items.where(F.size("template") < WINDOW).select(
        "question", F.lit(0).alias("at"), F.size("tokens").alias("length"), F.lit(True).alias("exact"),
        F.xxhash64("tokens").alias("window"))
    return long.unionByName(short).distinct()


def _singular(unit: Column) -> Column:
    """The same short form for one and for many of a unit."""
    return F.regexp_replace(F.regexp_replace(F.lower(unit), "^foot$", "feet"), "e?s?$", "")


def _consistent() -> Column:
    """Whether each slot value of the item stands for one value of the document.

    A name at either end of the item is left out: in the document it can run on into other words.
    """
    def pairs_of(part: Column) -> Column:
        kind = lambda i: F.get("item_template", i)
        end = lambda i: (kind(i) == "<name>") & ((i == 0) | (i == F.size("item_template") - 1))
        at = F.filter(F.sequence(part["first"], part["last"]), lambda i: kind(i).isin(*SLOTS) & ~end(i) & (
            kind(i) == F.get("template", i + part["shift"])))
        def value(tokens: str, i: Column, place: Column) -> Column:
            return F.when(kind(i) == "<unit>", _singular(F.get(tokens, place))).otherwise(F.get(tokens, place))
        return F.transform(at, lambda i: F.struct(value("item_tokens", i, i).alias("item"),
                                                  value("tokens", i, i + part["shift"]).alias("document")))
    pairs = F.flatten(F.transform("parts", pairs_of))
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.3, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                    broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units.

    Returns one row for each document row and item: the id columns, ``windows`` (those they
    share in the best alignment) and ``share`` of the item's windows that can match, at least
    ``min_share``. Windows of mostly numbers, names and units match word for word only.
    Documents without a leak have no row. Items with equal templates whose slots repeat
    alike are one question, reported under the smallest item id. Items under eight tokens are found word for
    word only. Null texts and items without a token match nothing; repeated rows are reported once; null ids are reported as null. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    source = source.withColumn("doc_key", F.xxhash64("id", "text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).where("text is not null")
    items = _tokens(items)
    # One consistent mapping stands for all items only if equal slots are equal in each of them.
    slots = F.filter("tokens", lambda _, i: F.get("template", i).isin(*SLOTS))
    pattern = F.transform(slots, lambda value: F.array_position(slots, value))
    # Short items are found as they are only, so each is a question of its own.
    question = F.when(F.size("tokens") < WINDOW, F.xxhash64("tokens")).otherwise(F.xxhash64("template", pattern))
    items = items.where(F.size("tokens") > 0).withColumn("question", question)
    known = written(_indexed(items), "benchmark-windows")
    items = items.groupBy("question").agg(
        F.min_by(F.struct("tokens", "template"), F.struct("item_id", "text")).alias("item"),
        F.min("item_id").alias("item_id"))
    items = written(items.select("question", "item_id", F.col("item.tokens").alias("item_tokens"),
                                 F.col("item.template").alias("item_template")), "benchmark-items")
    sizes = known.groupBy("question").agg(F.count_distinct("at").alias("most"),
                                          F.count_distinct(F.when(~F.col("exact"), F.col("at"))).alias("general"))
    # At most one length for each up to WINDOW; texts are hashed token by token only if items need it.
    lengths = sorted(row["length"] for row in known.where("exact").select("length").distinct().collect())

    index = F.broadcast(known) if known.count() <= broadcast_rows else known
    hashes = F.array(F.struct(F.lit(WINDOW).alias("length"), F.lit(False).alias("exact"), _windows("template").alias("windows")),
                     *(F.struct(F.lit(n).alias("length"), F.lit(True).alias("exact"), _windows("tokens", n).alias("windows"))
                       for n in lengths))
    found = (_tokens(source).select("doc_key", F.explode(hashes).alias("hashed"))
             .select("doc_key", "hashed.length", "hashed.exact", F.posexplode("hashed.windows").alias("place", "window"))
             .join(index, ["window", "length", "exact"]))
    shift = (F.col("place") - F.col("at")).alias("shift")
    aligned = (found.groupBy("doc_key", "question", shift, "at").agg(F.min("exact").alias("exact"), F.max("length").alias("length"))
               .groupBy("doc_key", "question", "shift")
               .agg(F.collect_list("at").alias("all"), F.collect_list(F.when(~F.col("exact"), F.col("at"))).alias("general_at"),
                    F.min("at").alias("first"), F.max(F.col("at") + F.col("length") - 1).alias("last")))
    part = F.struct("shift", "first", "last", "all", "general_at")
    near = F.collect_list(part).over(Window.partitionBy("doc_key", "question").orderBy("shift").rangeBetween(-NEAR, NEAR))
    # Each alignment counts alone too: a chance match beside it must not make it inconsistent.
    aligned = (aligned.select("doc_key", "question", F.array(part).alias("alone"), near.alias("near"))
               .select("doc_key", "question", F.explode(F.array_distinct(F.array("alone", "near"))).alias("parts"))
               .withColumn("windows", F.size(F.array_distinct(F.flatten("parts.all"))).cast("long"))
               .withColumn("alike", F.size(F.array_distinct(F.flatten("parts.general_at")))))
    # With other values only the general windows can match. A few of them are no question, though.
    share = F.greatest(F.col("windows") / F.col("most"),
                       F.col("alike") / F.greatest("general", F.least("most", F.lit(WINDOW))))
    likely = written(aligned.join(sizes, "question").withColumn("share", share)
                     .where(F.col("share") >= min_share).drop("most", "general", "alike"), "leak-candidates")
    texts = source.join(likely.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    leaks = _tokens(texts).join(likely, "doc_key").join(items, "question").where(_consistent())
    best = leaks.groupBy("doc_key", "question").agg(
        F.first("id").alias(id_column), F.first("item_id").alias(item_column),
        F.max(F.struct("windows", "share")).alias("best"))
    return best.select(id_column, item_column, "best.windows", "best.share")
