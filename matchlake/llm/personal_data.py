"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find what is certain. People also write such data in other ways, as in
"ann (at) mail.example" or a phone number without its country code. For these, loose patterns propose
every run of digits and marks as each kind it could be, and boosted trees decide by its format and
context. They learn from all certain spans of the same texts, with features that do not show the
marks the loose spellings lack. The score above which a proposal is taken is set for each kind
on all candidates that the trees have not seen.

All of it is Spark SQL and ``pyspark.ml``. Each text is searched in its own row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
# Possessive loops neither go back nor recurse, and the tests of the character before keep a long
# run of letters from being searched again from each of them.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OCTET = r"(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?"
OCTETS = rf"^{OCTET}(?:\.{OCTET}){{3}}$"
AT, DOT = r"(?: ?[\[({]at[\])}] ?| at |@)", r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
LOOSE = {
    "address": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    "number": r"\+?\(?[0-9](?:[ ()./-]{0,3}[0-9])++",
}
# Words that announce each kind.
CUES = {"email": "mail|contact|write to", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|pay",
        "phone": r"phone|\btel|call|mobile|fax"}
FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "digits", "groups", "longest", "last", "dots", "hyphens",
            "brackets", "blanks", "luhn", "octets", "glued", "assigned", "cue"]
# The trees know nothing of formats outside the range of these in what they learned from.
FORMAT = ["digits", "groups", "longest", "last"]
BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit rule of card numbers, for a string of up to 19 digits."""
    length = F.length(digits)
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), length), F.lit(0), lambda t, i: t + F.when(
        (length - i) % 2 == 1, F.substr(doubled, i, F.lit(1))).otherwise(F.substr(digits, i, F.lit(1))).cast("int"))
    return F.when(length.between(1, 19), total % 10 == 0).otherwise(False)


def _holds(kind: str, text: Column) -> Column:
    """Whether a match of the strict pattern passes the check of its kind."""
    count = F.length(_digits(text))
    return {"email": F.lit(True), "ip": text.rlike(OCTETS), "phone": count.between(10, 15),
            "card": F.when(count.between(14, 19), passes_luhn(_digits(text))).otherwise(False)}[kind]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, first: Column) -> Column:
    return F.aggregate(values, F.array(first), lambda t, v: F.concat(t, F.array(F.element_at(t, -1) + v)))


def running_totals(values: Column) -> Column:
    """The sum of each entry and all before it. Blocks keep the work in proportion for long arrays."""
    def joined(blocks: Column) -> Column:
        starts = _running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda t, v: t + v)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)),
                                    lambda b, start: F.slice(_running(b, start), F.lit(2), F.size(b))))

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        return F.when(F.size(values) > 0, F.transform(starts, lambda at: F.slice(values, at, F.lit(BLOCK)))).otherwise(
            F.array().cast("array<array<int>>"))

    return _bound(values, lambda v: _bound(blocks(v), joined))


def _search(text: Column, pattern: str, possible: Column) -> Column:
    """All matches, and what lies between them: one piece more."""
    nothing = F.array().cast("array<string>")
    return F.struct(F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(nothing).alias("hits"),
                    F.when(possible, F.split(text, pattern, -1)).otherwise(nothing).alias("between"))


def _ends(found: str) -> Column:
    pieces = F.slice(f"{found}.between", F.lit(1), F.size(f"{found}.hits"))
    return running_totals(F.zip_with(pieces, f"{found}.hits", lambda a, b: F.length(a) + F.length(b)))


def search_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Certain spans and loose candidates of each text; ``row`` numbers the rows.

    Written to the work folder, since the numbers would be others if a task ran again.
    """
    text = F.col("text")
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    digits, spelled = text.rlike("[0-9]"), text.rlike(r"@|[\[({]at[\])}]| dot ")
    possible = {"email": text.contains("@"), "ip": digits, "card": digits, "phone": digits & text.contains("+"),
                "address": spelled, "number": digits}
    found = source.select("id", *(_search(text, pattern, possible[name]).alias(name)
                                  for name, pattern in {**STRICT, **LOOSE}.items()))
    found = found.select("*", *(_ends(name).alias(f"{name}_ends") for name in (*STRICT, *LOOSE)))

    def certain(kind: str) -> Column:
        spans = F.zip_with(f"{kind}.hits", f"{kind}_ends", lambda hit, end: F.when(_holds(kind, hit), F.struct(
            (end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    def candidates(name: str) -> Column:
        return F.transform(F.arrays_zip(f"{name}.hits", f"{name}_ends", F.slice(f"{name}.between", F.lit(1), F.size(f"{name}.hits")).alias("before"),
                                        F.slice(f"{name}.between", F.lit(2), F.size(f"{name}.hits")).alias("after")),
                           lambda c: F.struct((c[f"{name}_ends"] - F.length(c["hits"])).alias("start"), c[f"{name}_ends"].alias("end"),
                                              c["hits"].alias("text"), F.right(c["before"], F.lit(24)).alias("before"),
                                              F.left(c["after"], F.lit(1)).alias("after"), F.lit(name).alias("shape")))

    numbers = F.filter(candidates("number"), lambda c: F.length(_digits(c["text"])) >= 7)
    return written(found.select("id", F.monotonically_increasing_id().alias("row"),
                                F.array_sort(F.concat(*map(certain, KINDS))).alias("certain"),
                                F.concat(candidates("address"), numbers).alias("candidates")), "personal-data")


def describe_candidates(found: DataFrame) -> DataFrame:
    """Each candidate once for each kind it could be, with its features.

    ``label`` is 1 if the candidate as a whole is certain to be of the kind, and ``open`` is true if no
    part of it is certain to be anything.
    """
    each = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    text = F.col("text")
    whole = {k: text.rlike(f"^{p}$") & _holds(k, text) for k, p in STRICT.items()}
    partly = text.rlike("|".join(STRICT[k] for k in ("email", "ip", "phone"))) | text.rlike(r"[0-9](?:[ -]?[0-9]){13}")
    each = each.withColumn("certain", F.coalesce(*(F.when(test, k) for k, test in whole.items())))
    each = each.withColumn("open", F.col("certain").isNull() & ~partly).where("open or certain is not null")
    count, parts = F.length(_digits(text)), F.size(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)))
    number = F.col("shape") == "number"
    could_be = {"email": ~number, "ip": number & (parts == 4), "card": number & count.between(12, 19),
                "phone": number & count.between(7, 15)}
    each = each.withColumn("kind", F.explode(F.array_compact(F.array(*(F.when(test, k) for k, test in could_be.items())))))
    # One spelling of the marks, and no country code.
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, AT, "@"), DOT, "."), r"^(?:\+|00)[0-9]{1,3}[ .-]?(?=[(0-9])", "")
    each = each.withColumn("plain", plain).withColumn("groups_of", F.regexp_extract_all("plain", F.lit("[0-9]+"), F.lit(0)))
    lengths = F.transform("groups_of", lambda g: F.length(g))
    marks = {name: F.length(F.regexp_replace("plain", f"[^{mark}]", "")) for name, mark in
             {"dots": ".", "hyphens": r"\-", "brackets": "()", "blanks": " "}.items()}
    before = F.lower("before")
    features = {
        **{f"is_{k}": F.col("kind") == k for k in KINDS}, **marks,
        "digits": F.length(_digits(F.col("plain"))), "groups": F.size("groups_of"),
        "longest": F.coalesce(F.array_max(lengths), F.lit(0)), "last": F.coalesce(F.try_element_at(lengths, F.lit(-1)), F.lit(0)),
        "luhn": passes_luhn(_digits(text)), "octets": text.rlike(OCTETS),
        "glued": F.col("before").rlike(r"[\p{L}0-9_]$") | F.col("after").rlike(r"[\p{L}0-9_]"),
        "assigned": F.col("before").rlike("[=:#\"'] ?$"),
        "cue": F.coalesce(*(F.when(F.col("kind") == k, before.rlike(words)) for k, words in CUES.items()))}
    return each.select("row", "start", "end", "text", "kind", "open", F.coalesce((F.col("certain") == F.col("kind")).cast("int"), F.lit(0)).alias("label"),
                       *(features[name].cast("double").alias(name) for name in FEATURES))


@dataclass(frozen=True)
class Selector:
    """Boosted trees, and for each kind the least score and the range of each format feature.

    Kinds without a least score are never added.
    """

    trees: GBTClassificationModel | None
    least: dict[str, float]
    ranges: dict[str, dict[str, tuple[float, float]]]

    def accepts(self) -> Column:
        """Whether a scored candidate is taken."""
        tests = []
        for kind, least in self.least.items():
            test = F.col("score") >= least
            for name, (low, high) in self.ranges[kind].items():
                test = test & F.col(name).between(low, high)
            tests.append(F.when(F.col("kind") == kind, test))
        return F.coalesce(*tests)


def _scored(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return trees.transform(vectors).withColumn("score", vector_to_array("probability")[1])


def learn_selector(candidates: DataFrame, precision: float = 0.95, rounds: int = 12) -> Selector:
    """Fit trees on all different candidates, and set the least scores.

    A fifth of the candidates is kept from the trees. Both labels have the same weight in all, whichever
    is rarer. From the least score of a kind on, ``precision`` of its kept candidates are certain, by
    weight; it lies halfway to the next lower score, or at 0.5 if there is none.
    """
    kept = F.crc32(F.col("text").cast("binary")) % 5 == 0
    rows = written(candidates.select("text", "kind", "label", *FEATURES).distinct().withColumn("kept", kept), "different-candidates")
    sizes = {row["label"]: row["n"] for row in rows.where("not kept").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Selector(None, {}, {})
    rows = rows.withColumn("weight", min(sizes.values()) / F.when(F.col("label") == 1, sizes[1]).otherwise(sizes[0]))
    # Other spellings are among the candidates without a label; small leaves would learn them by heart.
    trees = GBTClassifier(maxIter=rounds, maxDepth=3, minInstancesPerNode=20, minWeightFractionPerNode=0.005, stepSize=0.3,
                          seed=17, weightCol="weight").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("not kept")))
    # The trees give few different scores, however many candidates there are.
    levels = _scored(rows.where("kept"), trees).groupBy("kind", "score").agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    falling = Window.partitionBy("kind").orderBy(F.desc("score"))
    levels = levels.select("kind", "score", F.sum("right").over(falling).alias("right"), F.sum("n").over(falling).alias("n"),
                           F.lead("score").over(falling).alias("lower")).where(F.col("right") >= precision * F.col("n"))
    cut = F.coalesce((F.col("score") + F.col("lower")) / 2, F.least("score", F.lit(0.5)))
    least = {row["kind"]: row["least"] for row in levels.groupBy("kind").agg(F.min(cut).alias("least")).collect()}
    limits = rows.where("label = 1").groupBy("kind").agg(*(F.struct(F.min(f), F.max(f)).alias(f) for f in FORMAT))
    return Selector(trees, least, {row["kind"]: {f: tuple(row[f]) for f in FORMAT} for row in limits.collect()})


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    Returns one row per input row: the id column, ``certain`` and ``spans``. Both are arrays of
    ``(start, kind, end)`` in that order, in code points, with the end exclusive and kinds numbered as in
    ``KINDS``. ``spans`` holds the certain ones and those that the trees add. Null texts count as empty;
    repeated rows and null ids are kept, and other columns are ignored.
    """
    found = search_texts(docs, id_column, text_column)
    candidates = written(describe_candidates(found), "candidates")
    selector = learn_selector(candidates)
    out = found.select(F.col("id").alias(id_column), "row", "certain")
    if not selector.least:
        return out.select(id_column, "certain", F.col("certain").alias("spans"))
    number = F.coalesce(*(F.when(F.col("kind") == k, i) for i, k in enumerate(KINDS)))
    added = (_scored(candidates.where("open"), selector.trees).where(selector.accepts())
             .groupBy("row").agg(F.collect_list(F.struct("start", number.alias("kind"), "end")).alias("added")))
    spans = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "added")))
    return out.join(added, "row", "left").select(id_column, "certain", spans.alias("spans"))
