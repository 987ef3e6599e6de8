"""Finds personal data and credentials in texts.

Four kinds have fixed rules: email addresses, IP addresses, card numbers and
international phone numbers. Beyond them, weak supervision finds `secret`
spans (keys, tokens, passwords) and `number` spans (national phone and identity
numbers). Every candidate gets votes from three labellers: its form, a
gazetteer of words that stand around it, and the words just before it. None
is right every time, so expectation-maximisation estimates how reliable each
vote is and how likely each candidate is personal; with these labels a naive
Bayes classifier over the candidate's own features is trained, and it decides.

Candidates reach the driver only as counts by votes and features, of which
there are at most a few thousand kinds. Texts are read once.

Empty cases: a null text has no spans; without candidates nothing is added.
Repeated rows get equal answers. Positions count code points, end exclusive.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pinstrain.sources.tables import read_table

#: Each pattern starts only where a leftmost match can start, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}+"
NUMBER = r"(?<![A-Za-z0-9.+-])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,6}){1,4}+(?![A-Za-z0-9])"
CONTEXT_CHARS = 32
#: Words just before a span that announce a credential or a personal number.
CUES = {
    "secret": "password|passwd|pwd|token|secret|api[ _-]?key|access[ _-]?key|credential|bearer|login",
    "number": "phone|tel|mobile|cell|fax|call|ssn|social security|passport|identity|iban|account",
}
#: Words that stand around public numbers and names.
PUBLIC_WORDS = "version|licen[cs]e|apache|gnu|isbn|issn|rfc|iso|utf|http|page|chapter|section|figure|table|copyright"
#: Beginnings that issuers give to their keys.
KEY_STARTS = "AKIA|ASIA|gh[pousr]_|sk[-_]|pk[-_]|xox[abps]-|AIza|eyJ"

RULED = ("email", "ip", "card", "phone")
_MATCHES = "array<struct<kind:string,gap:int,before:string,value:string>>"


def find_matches(kind: str, text: Column, pattern: str) -> Column:
    """All leftmost matches of a pattern, each with the length and the end of the text since the last match."""
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), value.alias("value")
        ),
    )
    return F.filter(pairs, lambda p: p["value"].isNotNull())


def all_matches(text: Column) -> Column:
    """Matches of all patterns; a text without a character that a pattern needs is not searched for it."""
    digit = text.rlike("[0-9]")
    searches = [
        ("email", EMAIL, text.contains("@")), ("ip", IP, digit), ("card", CARD, digit), ("phone", PHONE, text.contains("+")),
        ("secret", SECRET, digit), ("number", NUMBER, digit),
    ]
    return F.concat(*(F.when(may, find_matches(kind, text, p)).otherwise(F.array()).cast(_MATCHES) for kind, p, may in searches))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def keeps_rule() -> Column:
    """True for matches that are personal data by a fixed rule; null for kinds without one."""
    kind, value, digits = F.col("kind"), F.col("value"), _digits(F.col("value"))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
    )


def place_matches(found: DataFrame) -> DataFrame:
    """Turns the matches of every row (_row, _matches) into spans: those that keep a rule, and candidates clear of them.

    Places are running sums over a text's matches, and the nearest ruled spans on both sides tell whether a
    candidate is clear, so the work grows evenly with the length of a text.
    """
    matches = found.select("_row", F.posexplode("_matches").alias("place", "m")).select("_row", "place", "m.*")
    length, before = F.length("value"), Window.unboundedPreceding
    read = F.sum(F.col("gap") + length).over(Window.partitionBy("_row", "kind").orderBy("place").rowsBetween(before, 0))
    spans = matches.withColumn("end", read).withColumns({"start": F.col("end") - length, "ruled": keeps_rule()}).where("ruled IS NULL OR ruled")
    row = Window.partitionBy("_row")
    left = F.max(F.when(F.col("ruled"), F.col("end"))).over(row.orderBy("start").rangeBetween(before, 0))
    right = F.min(F.when(F.col("ruled"), F.col("start"))).over(row.orderBy(F.col("start").desc()).rangeBetween(before, -1))
    clear = F.coalesce(F.col("left") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("right") >= F.col("end"), F.lit(True))
    return spans.withColumns({"left": left, "right": right}).where(F.col("ruled") | clear)


def _votes_and_features(kind: str) -> Column:
    """The votes of the labellers on a candidate (1, 0 or null for no opinion) and its features."""
    value, before = F.col("value"), F.lower("before")
    cue = before.rlike(rf"(?:{CUES[kind]})[^a-z0-9]{{0,4}}(?:(?:is|no|nr|number)[^a-z0-9]{{1,3}})?$")
    public = before.rlike(rf"(?:{PUBLIC_WORDS})[^a-z]{{0,12}}$")
    digits = F.length(_digits(value))
    if kind == "secret":
        form = F.when(value.rlike("^[0-9a-f]{16,}$") & value.rlike("[a-f]") | (F.length(value) >= 20) & value.rlike("[A-Z]") & value.rlike("[a-z]"), 1).when(
            value.rlike("^[A-Za-z]+[-_/+]?[0-9]{1,4}$|^[0-9/+_-]+$"), 0
        )
        gazetteer = F.when(value.rlike(f"^(?:{KEY_STARTS})"), 1).when(public, 0)
    else:
        form = F.when(digits.between(9, 12), 1).when((digits < 7) | value.rlike("^(?:19|20)[0-9]{2}[-/.]"), 0)
        gazetteer = F.when(public, 0)
    bucket = F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("string")
    share = F.floor(4 * digits / (F.length(value) + 1)).cast("string")
    features = F.array(bucket, share, value.rlike("[A-Z]").cast("string"), cue.cast("string"), before.rlike(r"[=:]\s*[\"']?$").cast("string"))
    return F.struct(F.array(form, gazetteer, F.when(cue, 1).when(public, 0)).alias("votes"), features.alias("features"))


def estimate_labels(groups: list[Row], turns: int = 50) -> list[float]:
    """By expectation-maximisation, the chance that the candidates of each group (votes, count) are personal."""
    labellers = range(len(groups[0].votes))
    share, hit, false = 0.5, [0.8 for _ in labellers], [0.2 for _ in labellers]
    chances: list[float] = []
    for _ in range(turns):
        chances = []
        for g in groups:
            yes, no = share, 1 - share
            for j in labellers:
                if g.votes[j] is not None:
                    yes *= hit[j] if g.votes[j] else 1 - hit[j]
                    no *= false[j] if g.votes[j] else 1 - false[j]
            chances.append(yes / (yes + no))
        weigh = lambda rows: sum(g["count"] * c for g, c in rows)
        both = list(zip(groups, chances, strict=True))
        share = (weigh(both) + 1) / (sum(g["count"] for g in groups) + 2)
        for j in labellers:
            spoke = [(g, c) for g, c in both if g.votes[j] is not None]
            voted = [(g, c) for g, c in spoke if g.votes[j]]
            unlike = lambda rows: [(g, 1 - c) for g, c in rows]
            hit[j] = (weigh(voted) + 8) / (weigh(spoke) + 10)
            false[j] = (weigh(unlike(voted)) + 2) / (weigh(unlike(spoke)) + 10)
    return chances


def train_classifier(groups: list[Row], chances: list[float]) -> set[tuple[str, ...]]:
    """Naive Bayes over the features, trained on the estimated labels: the feature combinations it accepts."""
    total, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for g, chance in zip(groups, chances, strict=True):
        for y, weight in enumerate((g["count"] * (1 - chance), g["count"] * chance)):
            total[y] += weight
            for place, value in enumerate(g.features):
                seen[place, value][y] += weight
    odds = lambda features: math.log(total[1] / total[0]) + sum(
        math.log(seen[f][1] / total[1]) - math.log(seen[f][0] / total[0]) for f in enumerate(features)
    )
    return {tuple(g.features) for g in groups if odds(g.features) > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replaces the column text of `docs` by `ruled` and `learnt`, arrays of (kind, start, end) in reading order by kind."""
    other = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "ruled", "learnt")]
    found = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*other).alias("_given"), all_matches(F.coalesce("text", F.lit(""))).alias("_matches")
    ).checkpoint()
    judged = F.when(F.col("kind") == "secret", _votes_and_features("secret")).when(F.col("kind") == "number", _votes_and_features("number"))
    spans = place_matches(found).select("_row", "kind", "start", "end", judged.alias("m")).checkpoint()
    counted = spans.where("m IS NOT NULL").groupBy("kind", "m.votes", "m.features").count().collect()
    accepted = []
    for kind in CUES:
        if groups := sorted((g for g in counted if g.kind == kind), key=str):
            accepted += [" ".join((kind, *f)) for f in sorted(train_classifier(groups, estimate_labels(groups)))]
    ruled = F.col("m").isNull()
    chosen = spans.where(ruled | F.concat_ws(" ", "kind", "m.features").isin(accepted))
    order = F.array_position(F.array(*map(F.lit, (*RULED, *CUES))), F.col("kind"))
    span = F.struct(order.alias("order"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "kind")
    listed = lambda which: F.transform(F.sort_array(F.collect_list(F.when(which, span))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    by_row = chosen.groupBy("_row").agg(listed(ruled).alias("ruled"), listed(~ruled).alias("learnt"))
    return found.drop("_matches").join(by_row, "_row", "left").select("_given.*", *(F.coalesce(c, F.array()).alias(c) for c in ("ruled", "learnt")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the ruled spans, and all spans.

    n_secret and n_number count what the classifier found: keys and national numbers.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count("ruled", kind) for kind in RULED),
        F.sha2(listed("ruled").cast("binary"), 256).alias("base_sha256"), listed(F.concat("ruled", "learnt")).alias("spans"),
        *(count("learnt", kind) for kind in CUES),
    )
