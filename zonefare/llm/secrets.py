"""Find secrets in texts: by their form, and by how random they look.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. A battery of randomness tests adds others. Every long token of letters
and digits gets an encoding, the smallest alphabet that holds it, and three tests of
the hypothesis that its symbols are drawn evenly and independently: chi-squared for
their counts, runs above and below the middle of the alphabet, and serial correlation. Hyphens and underscores
may only part a key into groups, so they are left out of the tests and kept in the span. Fisher's
method combines the p-values. Ordinary tokens are those whose hypothesis is rejected,
with the share of false rejections controlled (Benjamini-Hochberg) among tokens of similar
length, as short ones can show less. What is not rejected looks like a secret.

All steps are DataFrame expressions; texts without a match cost one scan per pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefare.session import stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
FALSE_REJECTIONS = 0.01  # largest share of secrets among the tokens dismissed as ordinary
LEAST_SYMBOLS = 16  # letters and digits of a token that is tested
_BINS = 1000
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in ``text`` of each row, by ``doc_id`` (unique).

    Returns ``doc_id``, ``base`` (spans found by form) and ``random`` (those that the tests add and no
    base span overlaps); both are arrays of ``start``, ``kind`` (place in ``KINDS``) and ``end``, sorted,
    in code points with the end exclusive. A null or empty text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNED, 0, F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2))), lambda m: F.length(m["part"]) >= 6
    )
    by_form = [assigned, _matches(text, ACCESS_KEY, 1), _matches(text, HEXADECIMAL, 2)]
    looks_coded = lambda m: m["part"].rlike("[0-9]") & m["part"].rlike("[A-Za-z]")
    found = stored(
        docs.select(
            "doc_id",
            F.array_sort(F.concat(*by_form)).alias("base"),
            F.filter(_matches(text, TOKEN, 3), looks_coded).alias("tokens"),
        ).withColumn("base", F.transform("base", _span)),
        "secrets",
    )
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    tokens = found.select("doc_id", F.explode(F.filter("tokens", apart)).alias("token"))
    random = _random_tokens(tokens).groupBy("doc_id").agg(F.array_sort(F.collect_list(_span(F.col("token")))).alias("random"))
    return found.join(random, "doc_id", "left").select(
        "doc_id", "base", F.coalesce("random", F.array().cast(_SPANS)).alias("random")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _span(match: Column) -> Column:
    return F.struct(match["start"].alias("start"), match["kind"].alias("kind"), match["end"].alias("end"))


def _matches(text: Column, pattern: str, kind: int, part: Column | None = None) -> Column:
    """All matches with their places, which follow from the lengths of what lies between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), (whole if part is None else part).alias("part")
    )
    item = "struct<start:int,kind:int,end:int,part:string>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["whole"])
        match = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["part"].alias("part"))
        return F.struct(end.alias("at"), F.array_append(state["found"], match.cast(item)).alias("found"))

    none = F.array().cast(f"array<{item}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    last = F.size(pieces) - 1  # what follows the last match
    return F.when(text.rlike(pattern), F.aggregate(F.slice(pieces, 1, last), start, add, lambda s: s["found"])).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z`` (a logistic approximation, within 0.0002)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(F.lit(500.0), 1.5976 * z + 0.07056 * z * z * z)))


def _random_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens whose randomness is not rejected."""
    plain = F.regexp_replace("token.part", "[-_=]", "")
    patterns = ("^[0-9a-f]+$", "^[0-9A-F]+$", "^[A-Z2-7]+$", "^[0-9a-z]+$", "^[0-9A-Za-z]+$")
    alphabet = F.lit(ALPHABETS[-1])
    for pattern, letters in reversed(list(zip(patterns, ALPHABETS, strict=False))):
        alphabet = F.when(F.col("plain").rlike(pattern), F.lit(letters)).otherwise(alphabet)
    rows = tokens.withColumn("plain", plain).where(F.length("plain") >= LEAST_SYMBOLS).withColumn("alphabet", alphabet)
    rows = rows.withColumn(
        "codes", F.transform(F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double") - 0.5)
    ).withColumn("n", F.size("codes").cast("double")).withColumn("k", F.length("alphabet").cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    squares = total(F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0))))
    free = F.col("k") - 1
    spread = 2 / (9 * free)
    evenness = (F.cbrt((F.col("k") / F.col("n") * squares - F.col("n")) / free) - (1 - spread)) / F.sqrt(spread)
    above = F.transform("codes", lambda c: c > F.col("k") / 2)
    high = F.size(F.filter(above, lambda a: a)).cast("double")
    following = lambda values: F.slice(values, 2, F.size(values) - 1)
    before = lambda values: F.slice(values, 1, F.size(values) - 1)
    runs = 1 + F.size(F.filter(F.zip_with(before(above), following(above), lambda a, b: a != b), lambda x: x)).cast("double")
    expected = 2 * high * (F.col("n") - high) / F.col("n") + 1
    deviation = F.sqrt(F.greatest(F.lit(1e-9), (expected - 1) * (expected - 2) / (F.col("n") - 1)))
    off = F.transform("codes", lambda c: c - F.col("k") / 2)
    products = total(F.zip_with(before(off), following(off), lambda a, b: a * b))
    variance = (F.col("k") * F.col("k") - 1) / 12
    serial = products / (variance * F.sqrt(F.col("n") - 1))
    p_values = [_tail(evenness), 2 * _tail(F.abs(runs - expected) / deviation), 2 * _tail(F.abs(serial))]
    half = -sum((F.log(F.greatest(F.lit(1e-300), F.least(F.lit(1.0), p))) for p in p_values), F.lit(0.0))
    rows = stored(
        rows.select(
            "doc_id", "token", F.floor(2 * F.log2("n")).alias("length_class"),
            (F.exp(-half) * (1 + half + half * half / 2)).alias("p"),  # chi-squared with six degrees of freedom
        ).withColumn("bin", F.ceil(F.col("p") * _BINS)),
        "tokens",
    )
    up_to = Window.partitionBy("length_class").orderBy("bin")  # at most _BINS + 1 rows for each class
    bins = rows.groupBy("length_class", "bin").count().select(
        "length_class", "bin", F.sum("count").over(up_to).alias("rejected"), F.sum("count").over(Window.partitionBy("length_class")).alias("all")
    )
    limits = (
        bins.where(F.col("bin") / _BINS * F.col("all") <= FALSE_REJECTIONS * F.col("rejected"))
        .groupBy("length_class").agg(F.max("bin").alias("limit"))
    )
    return rows.join(F.broadcast(limits), "length_class", "left").where("bin > coalesce(limit, 0)")  # a row for each class
