"""Find personal data in texts: strict formats, plus looser finds that a trained classifier accepts."""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
#: Strict formats. A match starts where the last one ended or at the start of a run, and repeats are
#: possessive: neither changes what matches, and both keep the time linear on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other ways to write the same data.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9A-Za-z+(.-])(?<![0-9)][\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
}
#: Cheap tests without which a pattern can't match.
NEEDS = {"email": "@", "phone": "+"}
LOOSE_NEEDS = {"email": r"[\[(]at[\])]", "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

#: Well-known top-level domains, card number prefixes and country calling codes.
DOMAINS = r"(?i)[.)\]]\x20?(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us)$"
CARD_PREFIXES = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
CALLING_CODES = r"^\+(1|7|20|27|3[0-469]|4[0-1,3-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CONTEXT = {
    "email": r"(?i)(mail|contact|write|reach|kontakt|correo|courriel)[^\n]{0,20}$",
    "ip": r"(?i)(\bip\b|server|host|address|login|adresse)[^\n]{0,20}$",
    "card": r"(?i)(card|visa|credit|payment|karte|carte|tarjeta)[^\n]{0,20}$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|telefon|t.l.phone|tel.fono)[^\n]{0,20}$",
}
VOTES = ("format", "gazetteer", "context", "apart")
TRAITS = ("separated", "opens_line", "varied", "long")
ROUNDS = 20


def _matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """The text's matches with the text before each, in order."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    return F.transform(
        F.arrays_zip(found.alias("value"), F.split(text, pattern).alias("before")),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), m["before"].alias("before"), m["value"].alias("value")
        ),
    )


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    reverse = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _by_kind(choices: dict[str, Column]) -> Column:
    value = F.lit(False)
    for kind, choice in choices.items():
        value = F.when(F.col("kind") == KINDS.index(kind), choice).otherwise(value)
    return value


def _format_holds() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    size = F.length(digits)
    part = F.split("value", r"\.")
    small = F.forall(part, lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.when(F.ltrim(p, F.lit("0")) == "", 0), F.lit(999)) <= 255)
    checks = {"email": F.lit(True), "ip": small, "card": size.between(16, 19) & _luhn(F.substring(digits, 1, 19)), "phone": size.between(8, 15)}
    return F.col("strict") & _by_kind(checks)


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per match, with its place, votes and traits; documents without a match have one row of kind null."""
    finds = {}
    for kind, pattern in STRICT.items():
        test = F.col("text").contains(NEEDS[kind]) if kind in NEEDS else F.col("text").rlike("[0-9][\x20.-]?[0-9]")
        finds[f"strict_{kind}"] = F.when(test & F.col("text").rlike(pattern), _matches(F.col("text"), pattern, kind, True))
    for kind, pattern in LOOSE.items():
        test = F.col("text").rlike(LOOSE_NEEDS[kind])
        finds[f"loose_{kind}"] = F.when(test, _matches(F.col("text"), pattern, kind, False))
    nothing = F.array().cast("array<struct<kind:int,strict:boolean,i:int,before:string,value:string>>")
    every = F.concat(*[F.coalesce(find, nothing) for find in finds.values()])
    rows = docs.select("row_id", "doc_id", F.explode_outer(every).alias("m")).select("row_id", "doc_id", "m.*")
    # The last part of a split has no match; it ends up here as a null value.
    before = Window.partitionBy("row_id", "kind", "strict").orderBy("i")
    end = F.sum(F.length("before") + F.length("value")).over(before)
    after = F.lead("before").over(before)
    digits = F.regexp_replace("value", "[^0-9]", "")
    known = {
        "email": F.col("value").rlike(DOMAINS),
        "ip": F.col("value").rlike(r"^(?!0|127\.|2[3-9][0-9])"),
        "card": digits.rlike(CARD_PREFIXES),
        "phone": F.col("value").rlike(CALLING_CODES) | F.col("value").rlike(r"^\(?[2-9]"),
    }
    near = {kind: F.right("before", F.lit(40)).rlike(words) for kind, words in CONTEXT.items()}
    marked = rows.withColumns(
        {
            "end": end,
            "start": end - F.length("value"),
            "format": _format_holds(),
            "gazetteer": _by_kind(known),
            "context": _by_kind(near),
            "apart": ~F.right("before", F.lit(1)).rlike(r"\w") & ~F.left(after, F.lit(1)).rlike(r"\w"),
            "separated": F.col("value").rlike(r"[^0-9A-Za-z]"),
            "opens_line": F.col("before").rlike(r"(^|\n)\x20*$"),
            "varied": F.size(F.array_distinct(F.split(F.left("value", F.lit(64)), ""))) >= 5,
            "long": F.length("value") >= 12,
        }
    )
    # Numbers far too short for a card or a phone are no candidates.
    size = F.length(digits)
    plausible = _by_kind({"email": F.lit(True), "ip": F.lit(True), "card": size.between(13, 19), "phone": size.between(7, 15)})
    return marked.where("kind IS NULL OR value IS NOT NULL").select(
        *marked.drop("before", "value", "i").columns, F.coalesce(F.col("format") | plausible, F.lit(True)).alias("plausible")
    )


def _log_odds(rates: dict[str, tuple[float, float]], share: float) -> Column:
    """Log-odds of personal data, given how often each sign appears on it and on other matches."""
    terms = [F.when(F.col(s), log(a / b)).otherwise(log((1 - a) / (1 - b))) for s, (a, b) in rates.items()]
    return reduce(Column.__add__, terms, F.lit(log(share / (1 - share))))


def span_classifier(candidates: DataFrame, work: Workspace) -> Column:
    """Train on the candidates, without true labels: a column that says whether one is personal data.

    Format, word-list, context and boundary labellers vote. Expectation-
    maximisation estimates how reliable each is, and so how likely each
    candidate is personal data. A naive Bayes classifier over the votes and
    further traits is then fitted to these probabilities. It works on counts of
    the 2**8 combinations of signs, so its cost after counting is fixed.
    """
    signs = [*VOTES, *TRAITS]
    groups = work.stage(candidates.where("plausible AND kind IS NOT NULL").groupBy(*signs).agg(F.count("*").alias("n")).na.fill(False).coalesce(1))
    share, rates = 0.5, dict.fromkeys(VOTES, (0.8, 0.3))

    def estimate(names: tuple[str, ...] | list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
        yes = F.col("n") / (1 + F.exp(-_log_odds(rates, share)))
        no = F.col("n") - yes
        sums = {"yes": F.sum(yes), "no": F.sum(no)}
        sums |= {f"yes_{s}": F.sum(F.when(F.col(s), yes).otherwise(0)) for s in names}
        sums |= {f"no_{s}": F.sum(F.when(F.col(s), no).otherwise(0)) for s in names}
        got = {k: v or 0.0 for k, v in groups.agg(*[c.alias(k) for k, c in sums.items()]).first().asDict().items()}
        # The added counts keep rates away from 0 and 1, and near the start when there are few candidates.
        seen = {s: ((got[f"yes_{s}"] + 4) / (got["yes"] + 5), (got[f"no_{s}"] + 1.5) / (got["no"] + 5)) for s in names}
        return (got["yes"] + 5) / (got["yes"] + got["no"] + 10), seen

    for _ in range(ROUNDS):
        share, rates = estimate(VOTES)
    final_share, final_rates = estimate(signs)
    return _log_odds(final_rates, final_share) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: personal data of each whole text as ``(kind, start, end, strict)``, by kind and start.

    Kinds are numbered as in ``KINDS``. Strict spans follow their format and its
    check: IP parts up to 255, card numbers of 16 to 19 digits with a valid
    checksum, phone numbers of 8 to 15 digits. Others are loosely written
    addresses and numbers, or ones that fail a check, which the classifier
    trained on these documents accepts. Offsets count code points; the end is
    exclusive.

    A null text is empty and has no spans. Every row gives one result row, also
    when it repeats another or has no ``doc_id``. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with Workspace(docs.sparkSession, "pii") as work:
        candidates = work.stage(_candidates(texts))
        accepted = span_classifier(candidates, work)
        # An accepted find gives way to the strict spans that it overlaps.
        text = Window.partitionBy("row_id")
        end_before = F.max(F.when(F.col("format"), F.col("end"))).over(text.orderBy("start", F.desc("format")))
        start_after = F.min(F.when(F.col("format"), F.col("start"))).over(text.orderBy(F.desc("start"), F.desc("format")))
        overlaps = F.coalesce(end_before > F.col("start"), F.lit(False)) | F.coalesce(start_after < F.col("end"), F.lit(False))
        span = F.struct("kind", "start", "end", F.col("format").alias("strict"))
        chosen = F.when(F.col("format") | (accepted & F.col("plausible") & ~overlaps), span)
        candidates = candidates.withColumn("chosen", chosen)
        return candidates.groupBy("row_id", "doc_id").agg(F.array_sort(F.collect_list("chosen")).alias("spans")).drop("row_id").checkpoint()
