"""Find and redact secrets in texts with built-in expressions only.

Fixed rules catch keys that announce themselves: assignments to a password-like name,
cloud access keys and long hexadecimal runs. Secrets without such marks look random, so
candidate strings (long runs of one character class) are also measured: a window slides
along the run and its Shannon entropy is kept up to date from the counts of the one
character that enters and the one that leaves. Runs on the allow-list are known
harmless look-alikes and are not measured.

Every row is handled by itself; there is no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; matches whose ``value`` group is short are dropped."""

    kind: str
    pattern: str
    value: int
    min_length: int
    #: Texts without this pattern cannot match; it is cheaper to test.
    hint: str


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"(?i)(?:passw(?:or)?d|secret|token|api_?key)",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one alphabet whose windows reach ``bits`` of entropy per character are secrets."""

    kind: str
    alphabet: str
    pattern: str
    window: int
    bits: float


CLASSES = (
    CharacterClass("entropy_hex", "0123456789abcdefABCDEF", r"[0-9A-Fa-f]{20,}", 20, 3.0),
    CharacterClass(
        "entropy_base64",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
        r"[A-Za-z0-9+/_=-]{24,}",
        24,
        4.0,
    ),
)

#: Candidate runs that are harmless although they may look random.
ALLOWED = (
    r"^[A-Za-z]+$",  # words run together
    r"^[0-9]+$",  # plain numbers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(256|384|512)-",  # published checksums
    r"(?i)example|placeholder|changeme",
)

_SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _span(start: Column, rank: int, kind: str, end: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.cast("int").alias("end")
    )


def _no_spans() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _located(text: Column, pattern: str, spans_of) -> Column:
    """Spans that ``spans_of(match, start)`` gives for each match of ``pattern``.

    Positions count code points: the text between matches and the matches themselves
    alternate, so their lengths add up to every match's start.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(state: Column, part: Column) -> Column:
        # The last piece of text has no match after it.
        begin = state["at"] + part["gap"]
        hit = F.coalesce(part["hit"], F.lit(""))
        return F.struct(
            (begin + F.length(hit)).alias("at"),
            F.when(hit == "", state["spans"]).otherwise(F.concat(state["spans"], spans_of(hit, begin))).alias("spans"),
        )

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def _rule_spans(text: Column, rank: int, rule: Rule) -> Column:
    def spans_of(hit: Column, start: Column) -> Column:
        value = F.regexp_extract(hit, rule.pattern, rule.value)
        span = F.array(_span(start, rank, rule.kind, start + F.length(hit)))
        return F.when(F.length(value) >= rule.min_length, span).otherwise(_no_spans())

    return F.when(text.rlike(rule.hint), _located(text, rule.pattern, spans_of)).otherwise(_no_spans())


def _random_stretches(run: Column, start: Column, rank: int, cls: CharacterClass) -> Column:
    """Merged windows of ``run`` whose entropy reaches the class's threshold.

    With counts n of the window's characters, the entropy is log2(w) - sum(n log2 n) / w.
    A slide changes two counts, so only two terms of the sum change.
    """
    w = cls.window
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(w + 1)])
    most = w * (math.log2(w) - cls.bits) + 1e-9
    letters = F.split(run, "")
    at = lambda i: F.instr(F.lit(cls.alphabet), F.get(letters, i))
    begin = F.struct(
        F.array_repeat(F.lit(0), len(cls.alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(-1).alias("open"),
        F.lit(-1).alias("close"),
        _no_spans().alias("done"),
    )
    closed = lambda s: F.concat(s["done"], F.array(_span(start + s["open"], rank, cls.kind, start + s["close"])))

    def step(s: Column, i: Column) -> Column:
        entering = at(i)
        leaving = F.when(i >= w, F.instr(F.lit(cls.alphabet), F.get(letters, F.greatest(i - w, F.lit(0))))).otherwise(0)
        n_in, n_out = F.get(s["counts"], entering), F.get(s["counts"], leaving)
        same = entering == leaving
        total = (
            s["sum"]
            + F.when(same, 0.0).otherwise(F.get(term, n_in + 1) - F.get(term, n_in))
            + F.when(same | (leaving == 0), 0.0).otherwise(F.get(term, F.greatest(n_out - 1, F.lit(0))) - F.get(term, n_out))
        )
        counts = F.transform(
            s["counts"],
            lambda n, k: n + F.when(k == entering, 1).otherwise(0) - F.when((k == leaving) & (leaving > 0), 1).otherwise(0),
        )
        random = (i >= w - 1) & (total <= most)
        apart = random & (s["open"] >= 0) & (i - w + 1 > s["close"])
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            F.when(random & (apart | (s["open"] < 0)), i - w + 1).otherwise(s["open"]).alias("open"),
            F.when(random, i + 1).otherwise(s["close"]).alias("close"),
            F.when(apart, closed(s)).otherwise(s["done"]).alias("done"),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(run) - 1), begin, step, lambda s: F.when(s["open"] >= 0, closed(s)).otherwise(s["done"])
    )


def _class_spans(text: Column, rank: int, cls: CharacterClass, allowed: tuple[str, ...]) -> Column:
    def spans_of(run: Column, start: Column) -> Column:
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | run.rlike(pattern)
        return F.when(harmless, _no_spans()).otherwise(_random_stretches(run, start, rank, cls))

    return F.when(text.rlike(cls.pattern), _located(text, cls.pattern, spans_of)).otherwise(_no_spans())


def rule_spans(text: Column) -> Column:
    """Spans that the fixed rules find, ordered by start and then by rule."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_rule_spans(text, k, rule) for k, rule in enumerate(RULES)]))


def entropy_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of random-looking text per character class, ordered by start."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(
        F.concat(*[_class_spans(text, len(RULES) + k, cls, allowed) for k, cls in enumerate(CLASSES)])
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document.

    Returns one row per input row: the id, ``rule_spans`` (found by fixed rules) and
    ``spans`` (those plus random-looking spans that no rule span covers). A span has a
    start, an exclusive end (both in code points) and a kind. Null and empty texts have
    no spans; repeated rows are each reported; other columns are ignored.
    """
    found = docs.select(
        F.col(id_col).alias(id_col),
        rule_spans(F.col(text_col)).alias("rule_spans"),
        entropy_spans(F.col(text_col)).alias("random"),
    )
    fresh = F.filter(
        "random",
        lambda r: ~F.exists("rule_spans", lambda s: (s["start"] <= r["start"]) & (s["end"] >= r["end"])),
    )
    return found.select(id_col, "rule_spans", F.array_sort(F.concat("rule_spans", fresh)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all columns and rows stay.

    Overlapping spans become one mark. Null texts stay null.
    """
    text = F.col(text_col)
    spans = F.array_sort(F.concat(rule_spans(text), entropy_spans(text)))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, span: Column) -> Column:
        gap = F.substr(text, s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        joined = (span["start"] < s["at"]) & (s["at"] > 0)
        return F.struct(
            F.greatest(s["at"], span["end"]).alias("at"),
            F.when(joined, s["out"]).otherwise(F.concat(s["out"], gap, F.lit(mark))).alias("out"),
        )

    rest = lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text)))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per rule, a digest of the rule spans and the list of all spans per document."""
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.col("rule_spans")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
