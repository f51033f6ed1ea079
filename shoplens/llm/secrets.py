"""Secrets in texts: known forms by pattern, other keys by how random they look.

Everything is a Spark SQL expression over one row.  Long words that mix digits with letters are tested
for randomness.  Each is read in the encoding its characters suggest, and must look like independent,
uniform symbols in three tests: chi-squared over the quarters of the alphabet, runs above and below
the middle, and correlation of neighbouring symbols.  Names and numbers strung together can pass these
by chance, so a word must also be more irregular than ordinary words are.  The Benjamini-Hochberg
procedure over the words of a text then bounds the share of ordinary words among those reported, with
weights in proportion to their length, because the tests tell more of longer words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import unused_name

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Words of 20 or more key characters with a digit and a letter among them.
WORD = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The less common half of the letters in English text.
RARE = "MFPGWYBVKXJQZmfpgwybvkxjqz"
#: Share of irregular steps in ordinary words, generously; random words have over half.
ORDINARY = 0.3
#: Matches whose places are added up together; a long list of them is built block by block.
_BLOCK = 128
_SPAN = "array<struct<start:int,kind:int,end:int,word:string>>"


def _matches(text: Column, pattern: str, kind: int, passes=None) -> Column:
    """Spans of all matches in one sweep: the text between two matches gives the place of the second."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, word: F.struct(gap.alias("gap"), word.alias("word")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["word"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["word"].alias("word"))
        keep = piece["word"].isNotNull() if passes is None else piece["word"].isNotNull() & passes(piece["word"])
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))


    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(F.slice(block["pieces"], block["first"], F.lit(_BLOCK)), F.struct(state["at"].alias("at"), F.array().cast(_SPAN).alias("spans")), step)
        join = lambda x: F.struct(x["at"].alias("at"), F.array_append(state["blocks"], x["spans"]).alias("blocks"))
        return F.element_at(F.transform(F.array(done), join), 1)

    def add_all(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(_BLOCK)), lambda i: F.struct(i.alias("first"), pieces.alias("pieces")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))

    found = F.element_at(F.transform(F.array(pieces), add_all), 1)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, within 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(word: Column) -> Column:
    """Chance that a uniformly random word would look less random in one of the three tests, corrected for their number."""
    alphabet = (
        F.when(word.rlike("^[0-9a-f]+$"), DIGITS + LOWER[:6])
        .when(word.rlike("^[0-9A-F]+$"), DIGITS + UPPER[:6])
        .when(word.rlike("^[A-Z2-7]+$"), UPPER + DIGITS[2:8])
        .when(word.rlike("^[0-9a-z]+$"), DIGITS + LOWER)
        .when(word.rlike("^[0-9A-Za-z]+$"), DIGITS + UPPER + LOWER)
        .otherwise(DIGITS + UPPER + LOWER + "+/-_")
    )
    size = F.when(F.length(alphabet) == 66, 64).otherwise(F.length(alphabet))
    # each symbol's place in the alphabet, from 0 to 1; the four marks stand for two symbols
    places = F.transform(F.split(word, "(?!^)(?!$)"), lambda c: (F.least(F.instr(alphabet, c), size) - 0.5) / size)

    def judge(x: Column) -> Column:
        n = F.size(x).cast("double")
        count = lambda a, b: F.size(F.filter(x, lambda v: (v >= a) & (v < b))).cast("double")
        squares = sum(((count(i / 4, (i + 1) / 4) - n / 4) * (count(i / 4, (i + 1) / 4) - n / 4) for i in range(1, 4)), (count(0, 0.25) - n / 4) * (count(0, 0.25) - n / 4))
        cube = F.pow(squares / (n / 4) / 3, F.lit(1 / 3))
        uniform = _tail((cube - (1 - 2 / 27)) / (2 / 27) ** 0.5)
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5))).cast("double")
        runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5))
        serial = 2 * _tail(F.abs(products) * 12 / F.sqrt(n - 1))
        return F.least(3 * F.least(uniform, runs, serial), F.lit(1.0))

    return F.element_at(F.transform(F.array(places), judge), 1)


def irregularity(word: Column) -> Column:
    """Chance that an ordinary word has as many irregular steps: to a rare letter, from letters to digits or back, or to a capital."""
    kind = lambda c: F.when(c.rlike("[0-9]"), 0).when(c.rlike("[A-Z]"), 1).when(c.rlike("[a-z]"), 2)
    irregular = lambda p: F.lit(RARE).contains(p["b"]) | F.coalesce((kind(p["a"]) != kind(p["b"])) & ~(p["a"].rlike("[A-Z]") & p["b"].rlike("[a-z]")), F.lit(False))

    def judge(x: Column) -> Column:
        n = F.size(x) - 1
        pairs = F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, F.lit(2), n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        z = (F.size(F.filter(pairs, irregular)) - 0.5 - ORDINARY * n) / F.sqrt(ORDINARY * (1 - ORDINARY) * n)
        return F.when(z > 0, _tail(z)).otherwise(1.0)

    return F.element_at(F.transform(F.array(F.split(word, "(?!^)(?!$)")), judge), 1)


def _random_words(found: Column, share: float, lost: float) -> Column:
    """The words found in a text that pass the tests and, but for a part of ``share``, are no ordinary ones."""

    def control(tested: Column) -> Column:
        total = F.aggregate(tested, F.lit(0.0), lambda s, w: s + F.length(w["span"]["word"]))
        weighted = lambda w: w["chance"] * total / F.size(tested) / F.length(w["span"]["word"])
        passed = F.filter(F.array_sort(F.transform(tested, weighted)), lambda p, i: p <= share * (i + 1) / F.size(tested))
        limit = F.coalesce(F.array_max(passed), F.lit(-1.0))
        return F.transform(F.filter(tested, lambda w: weighted(w) <= limit), lambda w: w["span"])

    chance = lambda word: F.when(randomness(word) > lost, irregularity(word)).otherwise(1.0)
    tested = F.transform(found, lambda s: F.struct(s.alias("span"), chance(s["word"]).alias("chance")))
    return F.when(F.size(found) == 0, found).otherwise(F.element_at(F.transform(F.array(tested), control), 1))


def find_secrets(texts: DataFrame, text_column: str = "text", share: float = 0.01, lost: float = 0.01, name: str = "secrets") -> DataFrame:
    """Add a column, called ``secrets`` or ``name``, to ``texts``: spans (``start``, ``kind``, ``end``, ``word``) in code points, by start.

    ``kind`` numbers ``KINDS``.  ``share`` bounds the ordinary words among the random ones
    reported, and ``lost`` the random words that the randomness tests turn away.
    Random words that overlap a known form are left out.  A null text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    long_enough = lambda word: F.length(F.regexp_extract(word, ASSIGN, 1)) >= 8
    known = F.concat(_matches(text, ASSIGN, 0, long_enough), _matches(text, ACCESS, 1), _matches(text, HEX, 2))

    def join(base: Column) -> Column:
        alone = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.array_sort(F.concat(base, F.filter(_random_words(_matches(text, WORD, 3), share, lost), alone)))

    return texts.withColumn(name, F.element_at(F.transform(F.array(known), join), 1))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_report(texts: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their spans, and all spans as text."""
    found = find_secrets(texts.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = span_text(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select(
        "doc_id", *(count(i).alias(f"n_{KINDS[i]}") for i in range(3)), F.sha2(known, 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans")
    )


def mask_secrets(texts: DataFrame) -> DataFrame:
    """``texts`` with each secret in ``text`` replaced by its kind in angle brackets."""
    spans = unused_name("secrets", texts.columns)
    found = find_secrets(texts, name=spans)

    def step(state: Column, span: Column) -> Column:
        # a span that overlaps the one before is masked from where that one ended
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), name, F.lit(">"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["parts"], F.concat(gap, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(F.col("text"))
    return found.withColumn("text", masked).select(texts.columns)
