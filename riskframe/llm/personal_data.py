"""Spans of personal data: e-mail addresses, IP addresses, card and phone
numbers.

Strict patterns give the base spans, which always stay.  Looser patterns
propose more spans.  Every span then gets votes from several weak labelers:
a strict pattern, a gazetteer, the words in front of it, a checksum or range,
and clean edges.  Expectation-maximisation estimates how reliable each
labeler is without any labelled data, and a classifier trained on its
outcome decides which proposed spans are kept.

Everything that touches text is a Spark SQL expression.  Only the number of
spans for each combination of votes reaches the driver, a few hundred rows at
most.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")  # also the order of spans that start together


@dataclass(frozen=True)
class Kind:
    strict: str  # pattern of base spans
    loose: str  # pattern of further candidates
    hint: str  # a candidate needs this pattern somewhere in the text
    words: str  # pattern of words that announce such data
    listed: str  # gazetteer: pattern of known endings, ranges and prefixes


# Possessive quantifiers and the look-behinds only keep long runs of
# characters from being tried again from each position; the matches are those
# of the plain patterns.
PATTERNS = {
    "email": Kind(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?i:dot)[\])]) ?[A-Za-z0-9-]++)++",
        r"[\[(](?i:at)[\])]",
        r"(?i)\b(?:e-?mail|mail|contact|correo|courriel|kontakt|write|to)\b",
        r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
        r"(?:[0-9A-Fa-f]{1,4}:){7}",
        r"(?i)\b(?:ip|host|server|address|adresse|dirección|from|client|login)\b",
        r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^2[0-9A-Fa-f]{3}:",
    ),
    "card": Kind(
        r"[0-9](?:[ -]?[0-9]){13,}+",  # shorter runs are no cards
        r"(?<![0-9.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        r"[0-9]{4}[./_][0-9]{4}[./_][0-9]{4}[./_]",
        r"(?i)\b(?:card|credit|visa|mastercard|amex|karte|carte|tarjeta|payment)\b",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    ),
    "phone": Kind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"(?<![0-9A-Za-z+.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono|ruf)\b",
        r"^\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?[2-9][0-9]{2}",
    ),
}
SMALL_NUMBER = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT = 30  # characters in front of a span in which its labeler looks for words
LABELERS = 5
PLACES = 512  # added up in one go


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once.  Inside a function that
    runs per array element, any other expression is computed each time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """The sum of all numbers before each one, for an array with some.  Every
    step of an aggregate copies what it has built, so long arrays are added up
    in pieces."""

    def before(values: Column, start: Column) -> Column:
        added = lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
        return F.slice(F.aggregate(values, F.array(start), added), F.lit(1), F.size(values))

    def sums(pieces: Column) -> Column:
        totals = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0), lambda done, x: done + x))
        return F.flatten(F.zip_with(pieces, before(totals, F.lit(0)), before))

    places = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / PLACES).cast("int"))
    return with_value(F.transform(places, lambda k: F.slice(numbers, k * PLACES + 1, F.lit(PLACES))), sums)


def matches(text: Column, pattern: str) -> Column:
    """Places of all matches, as structs of start, end, value and the text
    in front (back to the match before).  Positions count characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("before"))  # the last piece has no match

    def placed(x: Column, at: Column) -> Column:
        start = at + F.length(x["before"])
        end, before = start + F.length(x["value"]), F.right(x["before"], F.lit(CONTEXT))
        return F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))

    def all_placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda x: F.length(x["before"]) + F.coalesce(F.length(x["value"]), F.lit(0)))
        return F.filter(F.zip_with(pieces, with_value(lengths, running_sums), placed), lambda x: x["value"].isNotNull())

    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    return F.when(text.rlike(pattern), with_value(pieces, all_placed)).otherwise(none)


def passes(kind: str, value: Column) -> Column:
    """The check that a base match of this kind must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{SMALL_NUMBER}(?:\.{SMALL_NUMBER}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def candidates(text: Column) -> Column:
    """All base and proposed spans of a text: start, kind (place in KINDS),
    end, base, and votes (one bit per labeler) with a length class."""
    found = []
    for number, name in enumerate(KINDS):
        kind = PATTERNS[name]
        for base, pattern in ((True, kind.strict), (False, kind.loose)):
            spans = matches(text, pattern)
            if base:
                spans = F.filter(spans, lambda x: passes(name, x["value"]))
            else:
                spans = F.when(text.rlike(kind.hint), spans)

            def voted(x: Column) -> Column:
                votes = (
                    F.lit(base),
                    x["value"].rlike(kind.listed),
                    x["before"].rlike(kind.words),
                    F.lit(True) if name in ("email", "ip") else passes(name, x["value"]),
                    (x["before"] == "") | x["before"].rlike(r"[\s,;:(\[<\"'=]$"),
                )
                cell = sum((v.cast("int") * (1 << i) for i, v in enumerate(votes)), F.lit(0))
                length = F.least(F.floor(F.length(x["value"]) / 6), F.lit(7)).cast("int")
                return F.struct(
                    x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"),
                    F.lit(base).alias("base"), (length * (1 << LABELERS) + cell).alias("cell"),
                )

            found.append(F.coalesce(F.transform(spans, voted), F.expr("cast(array() as array<struct<start:int,kind:int,end:int,base:boolean,cell:int>>)")))
    return F.array_sort(F.concat(*found))


def reliable_cells(cells: dict[tuple[int, int], int], rounds: int = 50) -> set[tuple[int, int]]:
    """The (kind, cell) combinations that the trained classifier accepts.

    ``cells`` has the number of spans of each combination.  For each kind,
    expectation-maximisation estimates how often each labeler votes for true
    and for false spans.  The classifier adds the lengths of the spans it
    found likely or unlikely as one more piece of evidence.
    """
    accepted = set()
    for kind in {k for k, _ in cells}:
        rows = [(c >> LABELERS, [c >> i & 1 for i in range(LABELERS)], n, c) for (k, c), n in cells.items() if k == kind]
        chance = [(1 + sum(votes)) / (LABELERS + 2) for _, votes, _, _ in rows]

        def evidence(groups: list, chance=chance, rows=rows) -> dict:
            """Per group value, its share among true and among false spans."""
            kinds = set(groups)
            totals = [sum(n * (p if true else 1 - p) for p, (_, _, n, _) in zip(chance, rows)) for true in (1, 0)]
            return {
                g: [
                    (1 + sum(n * (p if true else 1 - p) for p, (_, _, n, _), x in zip(chance, rows, groups) if x == g))
                    / (total + max(2, len(kinds)))
                    for true, total in zip((1, 0), totals)
                ]
                for g in kinds
            }

        for step in range(rounds + 1):
            total = sum(n for *_, n, _ in rows)
            prior = (1 + sum(p * n for p, (_, _, n, _) in zip(chance, rows))) / (total + 2)
            features = [[votes[i] for _, votes, _, _ in rows] for i in range(LABELERS)]
            if step == rounds:  # the classifier itself
                features.append([length for length, *_ in rows])
            tables = [evidence(values, chance) for values in features]
            likely = []
            for r in range(len(rows)):
                true, false = prior, 1 - prior
                for values, table in zip(features, tables):
                    true, false = true * table[values[r]][0], false * table[values[r]][1]
                likely.append(true / (true + false))
            chance[:] = likely
        accepted |= {(kind, c) for p, (*_, c) in zip(chance, rows) if p >= 0.5}
    return accepted


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans) for every row: arrays of structs (start, kind, end)
    in text order, with ``kind`` a name of KINDS.

    ``base`` holds the spans of the strict patterns, ``spans`` also the
    accepted proposals that overlap no base span.  A null text counts as
    empty and gives empty arrays; other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = saved(docs.select(F.col(key), candidates(body).alias("found")), "personal-data-candidates")
    counted = found.select(F.explode("found").alias("x")).groupBy("x.kind", "x.cell").count().collect()
    good = [f"{k}:{c}" for k, c in sorted(reliable_cells({(r["kind"], r["cell"]): r["count"] for r in counted}))]
    found = found.withColumn("base", F.filter("found", lambda x: x["base"]))
    clear = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    trusted = lambda x: F.concat_ws(":", x["kind"].cast("string"), x["cell"].cast("string")).isin(good) if good else F.lit(False)
    named = lambda x: F.struct(x["start"], F.element_at(F.lit(list(KINDS)), x["kind"] + 1).alias("kind"), x["end"])
    return found.select(
        key,
        F.transform("base", named).alias("base"),
        F.transform(F.filter("found", lambda x: x["base"] | (trusted(x) & clear(x))), named).alias("spans"),
    )


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
