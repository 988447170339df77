"""Personal data in texts, found with column expressions only.

Regular expressions propose spans. Checksums (Luhn for cards, mod 97 for bank
accounts) and value ranges confirm them, and words nearby raise the score.
Positions are counted in code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.columns import bind, running_totals

# Kinds that are reported whenever pattern and check agree, in report order.
BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds that are reported only when their score reaches MIN_SCORE.
SCORED_KINDS = ("iban", "national_id")
MIN_SCORE = 0.5

# Possessive quantifiers and look-behinds keep every pattern linear in the
# length of the text. They change no match: what follows each run is never a
# character of the run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Score of a confirmed span without context.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.5, "iban": 0.8, "national_id": 0.3}
# Words that raise the score of a span when they stand within 40 characters before it.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": "card|credit|debit|visa|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|account|transfer",
    "national_id": "ssn|social security|national id|tax id|insurance",
}
_CONTEXT_BONUS = 0.3
_CONTEXT_LENGTH = 40


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: (F.ascii(F.substring(digits, -i, F.lit(1))) - 48) * (2 - i % 2),
    )
    return F.aggregate(values, F.lit(0), lambda s, v: s + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether a bank account number, country code first, leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    codes = F.transform(
        F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(F.substring(moved, i, F.lit(1)))
    )
    # Letters count as two digits, A as 10.
    rest = F.aggregate(
        codes, F.lit(0), lambda s, c: F.when(c >= 65, s * 100 + c - 55).otherwise(s * 10 + c - 48) % 97
    )
    return rest == 1


def _valid(kind: str, hit: Column) -> Column:
    """The check that confirms a match of the kind's pattern."""
    if kind == "ip":
        parts = F.transform(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind in ("card", "phone"):
        digits = F.regexp_replace(hit, "[^0-9]", "")
        low, high = (14, 19) if kind == "card" else (10, 15)
        in_range = F.length(digits).between(low, high)
        return F.when(in_range, bind(digits, _luhn)).otherwise(False) if kind == "card" else in_range
    if kind == "iban":
        return bind(F.regexp_replace(hit, " ", ""), _mod97)
    return F.lit(True)


def _last(text: Column) -> Column:
    """The last characters of a text, as many as count as context."""
    return F.substring(text, -_CONTEXT_LENGTH, _CONTEXT_LENGTH)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind, as an array of (start, rank, end, kind, score)."""
    pattern = PATTERNS[kind]
    rank = (*BASE_KINDS, *SCORED_KINDS).index(kind)
    # The texts between the matches give the positions: each match starts after
    # all earlier matches and gaps.
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps")
    )

    def placed(f: Column) -> Column:
        steps = F.zip_with(
            f["gaps"], f["hits"], lambda g, h: (F.length(g) + F.coalesce(F.length(h), F.lit(0))).cast("long")
        )

        # The end of each gap with its match. The text before a match is the gap
        # before it and, if that is short, as many of these as can be in reach.
        tails = F.zip_with(f["gaps"], f["hits"], lambda g, h: _last(F.concat(g, F.coalesce(h, F.lit("")))))

        def before(tails: Column, i: Column) -> Column:
            gap = F.get(f["gaps"], i)
            earlier = F.slice(tails, F.greatest(i - _CONTEXT_LENGTH + 1, F.lit(1)), F.least(i, F.lit(_CONTEXT_LENGTH)))
            whole = F.concat(F.array_join(earlier, ""), gap)
            return _last(F.when((i == 0) | (F.length(gap) >= _CONTEXT_LENGTH), gap).otherwise(whole))

        def span(ends: Column, tails: Column, hit: Column, i: Column) -> Column:
            near = F.lower(before(tails, i))
            bonus = F.when(near.rlike(CONTEXT[kind]), _CONTEXT_BONUS).otherwise(0.0)
            return F.struct(
                (F.get(ends, i) - F.length(hit)).alias("start"),
                F.lit(rank).alias("rank"),
                F.get(ends, i).alias("end"),
                F.lit(kind).alias("kind"),
                F.least(F.lit(1.0), F.lit(SCORES[kind]) + bonus).alias("score"),
                _valid(kind, hit).alias("valid"),
            )

        return bind(
            running_totals(steps),
            lambda ends: bind(tails, lambda t: F.transform(f["hits"], lambda hit, i: span(ends, t, hit, i))),
        )

    least = 0.0 if kind in BASE_KINDS else MIN_SCORE
    return F.when(
        text.rlike(pattern), F.filter(bind(found, placed), lambda s: s["valid"] & (s["score"] >= least))
    )


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Add the personal data of every whole text as an array of (start, end, kind, score).

    Spans are ordered by start, then kind. Within a kind they are the leftmost
    ones and don't overlap; a match that fails its check is dropped and not
    tried again. A null text counts as empty and gives an empty array. Rows
    are neither dropped nor merged. A column of the name out_col is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kinds = (*BASE_KINDS, *SCORED_KINDS)
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double,valid:boolean>>")
    spans = F.array_sort(F.concat(*[F.coalesce(_spans(text, kind), empty) for kind in kinds]))
    return docs.withColumn(
        out_col,
        F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "score")])),
    )


def span_digest(spans: Column) -> Column:
    """The spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans of each base kind counted, their digest, and all spans."""
    found = find_personal_data(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", "found")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        id_col,
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(span_digest(base), 256).alias("base_sha256"),
        span_digest(F.col("found")).alias("spans"),
    )
