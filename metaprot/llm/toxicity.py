"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols, and small transducers for targets, insults, threats, negation and reported
speech, composed into one, weigh the matches of each clause.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the closed classes, in English, German, French and Spanish.
INSULTS = (
    "idiot idiots stupid moron morons dumb fool loser losers scum trash garbage clown pathetic worthless disgusting "
    "jerk imbecile vermin filth coward bastard bitch asshole "
    "dumm idioten trottel abschaum versager widerlich schwachkopf arschloch "
    "imbécile crétin abruti ordure connard débile minable "
    "idiota estúpido estúpida imbécil basura escoria tonto gilipollas patético"
).split()
TARGETS = (
    "you your yours yourself he she him her they them their "
    "du dich dir dein deine ihr euch sie "
    "tu te toi ton ta vous votre vos il elle ils elles "
    "tú ti tus usted ustedes él ella ellos ellas"
).split()
#: Targets that are no object of a threat, and those that may stand before its verb.
SUBJECTS = "he she they du tu il ils tú".split()
OBJECTS = "dich dir euch sie te toi vous ti".split()
NEGATIONS = "not never no nobody nicht nie kein keine pas jamais aucun nunca jamás ningún".split()
REPORTS = (
    "said says wrote quoted reported called claims "
    "sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"
).split()
THREATS = (
    "kill hurt destroy burn stab shoot punish "
    "töten umbringen verletzen tuer frapper brûler matar golpear quemar"
).split()

#: Clauses end at these marks and at line ends.
CLAUSE_ENDS = ".!?;:"

#: Factors on the weight of an insult or threat.
TARGETED, NEGATED, REPORTED = 1.5, 0.4, 0.5
#: Weight of words that no labelled text confirms: they pass 0.5 with a target only, since clean texts have them too.
UNCONFIRMED = 0.5
#: After so many words, half of an unconfirmed match is forgotten.
FADING_WORDS = 25

#: Labelled documents that the lexicon is learned from, at most.
LABELLED_DOCS = 20_000
#: Lengths of word beginnings that may become an entry; 0 is the whole word.
STEM_LENGTHS = (0, 4, 5, 6)
#: Of the documents with an entry, this share is toxic, and chance makes that so unlikely.
MIN_TOXIC_SHARE = 0.99
MIN_EVIDENCE = 16.0


#: A transducer: from a state and a symbol to the next state, the symbol written (or none) and a
#: factor on its weight. It starts in state "". Symbols without an entry are copied, state unchanged.
Transducer = dict[tuple, tuple]

# Symbols read: i insult, h threat, n negation, r reported speech; t target, s one that can only be a
# subject, o one that may be an object before the verb. Symbols between the transducers: i+ insult with a
# target, hs threat beside a subject, h+ threat with its object, m match.

#: Targets after a match. This one reads the clause from its end.
TARGETS_AFTER: Transducer = {
    ("", "s"): ("s", "s", 1), ("", "t"): ("t", "t", 1), ("", "o"): ("t", "o", 1),
    ("s", "t"): ("t", "t", 1), ("s", "o"): ("t", "o", 1),
    ("s", "i"): ("s", "i+", 1), ("t", "i"): ("t", "i+", 1),
    ("s", "h"): ("s", "hs", 1), ("t", "h"): ("t", "h+", 1),
}
#: Targets before a match. The object of "burn them" follows, but "dich" may come first.
TARGETS_BEFORE: Transducer = {
    ("", "s"): ("s", None, 1), ("", "t"): ("s", None, 1), ("", "o"): ("o", None, 1), ("s", "o"): ("o", None, 1),
    ("s", "i"): ("s", "i+", 1), ("o", "i"): ("o", "i+", 1),
    ("s", "h"): ("s", "hs", 1), ("o", "h"): ("o", "h+", 1), ("o", "hs"): ("o", "h+", 1),
}
#: Insults count with or without a target.
INSULT: Transducer = {("", "i"): ("", "m", 1), ("", "i+"): ("", "m", TARGETED)}
#: Threats need a target, and it only adds to their weight as their object: "burn them", not "they burn wood".
THREAT: Transducer = {("", "h"): ("", None, 1), ("", "hs"): ("", "m", 1), ("", "h+"): ("", "m", TARGETED)}
#: Negation holds for the next match.
NEGATION: Transducer = {("", "n"): ("n", None, 1), ("n", "m"): ("", "m", NEGATED)}
#: Reported speech holds for the rest of the clause.
REPORT: Transducer = {("", "r"): ("r", None, 1), ("r", "m"): ("r", "m", REPORTED)}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with what ``first`` writes."""
    symbols = {symbol for _, symbol in [*first, *second]}
    composed, names, waiting = {}, {("", ""): ""}, [("", "")]
    while waiting:
        a, b = state = waiting.pop()
        for symbol in symbols:
            next_a, between, factor = first.get((a, symbol), (a, symbol, 1))
            next_b, written, more = second.get((b, between), (b, between, 1)) if between else (b, None, 1)
            if (next_a, next_b) not in names:
                names[next_a, next_b] = (next_a, next_b)
                waiting.append((next_a, next_b))
            composed[names[state], symbol] = names[next_a, next_b], written, factor * more
    return composed


GRAMMAR = reduce(compose, [TARGETS_BEFORE, INSULT, THREAT, NEGATION, REPORT])


def transduce(machine: Transducer, symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
    """Run ``(symbol, weight)`` pairs through a transducer."""
    state = ""
    for symbol, weight in symbols:
        state, written, factor = machine.get((state, symbol), (state, symbol, 1))
        if written:
            yield written, weight * factor


def clause_weight(symbols: list[tuple[str, float]]) -> float:
    """The summed weight of the insults and threats in one clause, given as ``(symbol, weight)`` pairs."""
    if not any(symbol in "ih" for symbol, _ in symbols):
        return 0.0
    marked = [*transduce(TARGETS_AFTER, reversed(symbols))]
    return sum(weight for _, weight in transduce(GRAMMAR, reversed(marked)))


def _stems(length: int) -> Column:
    longer = F.filter("words", lambda w: F.length(w) > length)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))


def learn_insults(docs: DataFrame, labels: DataFrame, max_docs: int = LABELLED_DOCS) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, with their log odds.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``max_docs`` documents are read, chosen
    by a hash of their id. Copies of a text count once. An entry occurs in toxic documents
    nearly alone (``MIN_TOXIC_SHARE``), with a log-likelihood ratio against chance of at
    least ``MIN_EVIDENCE``; entries that only restate a shorter one are left out.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", F.array_distinct(words).alias("words")
    ).dropDuplicates(["words"]).persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        sample.unpersist()
        return {}
    stems = F.flatten(F.array(*[_stems(n) if n else F.col("words") for n in STEM_LENGTHS]))
    counts = sample.select("toxic", F.explode(F.array_distinct(stems)).alias("entry")).groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    share, usual = toxic / (toxic + clean), sizes[1] / (sizes[1] + sizes.get(0, 0) + 1)
    evidence = toxic * F.log(share / usual) + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0)
    odds = F.log((toxic / sizes[1]) / ((clean + 0.5) / (sizes.get(0, 0) + 1)))
    found = (
        counts.where(toxic > 0).where(share >= MIN_TOXIC_SHARE).where(evidence >= MIN_EVIDENCE)
        .select("entry", odds.alias("odds")).collect()
    )
    sample.unpersist()
    entries: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["entry"].rstrip("*")), r["entry"])):
        word = row["entry"].rstrip("*")
        if not any(word[:n] + "*" in entries for n in STEM_LENGTHS if n and n <= len(word)):
            entries[row["entry"]] = row["odds"]
    return entries


def toxicity_score(insults: dict[str, float]) -> Callable[[str], Column]:
    """A column function from a text to its score, from 0 (nothing matched) to 1.

    ``insults`` adds to the words of ``INSULTS`` and overrides their weight of ``UNCONFIRMED``.
    The score is ``1 - exp(-w)`` for the summed weight of all clauses; an insult with the
    lexicon's usual odds passes 0.5 by itself, a negated or reported one does not. Clauses with
    unconfirmed words alone add up where they stand close together, and the worst such place
    counts, so that a long text gathers nothing from single words far apart. A null or text
    without matches scores 0.
    """
    usual = sorted(insults.values())[len(insults) // 2] if insults else 1.0
    classes = {w: (s, 0.0) for s, ws in zip("tsonr", (TARGETS, SUBJECTS, OBJECTS, NEGATIONS, REPORTS)) for w in ws}
    classes |= {w: ("h", UNCONFIRMED) for w in THREATS}
    weights = dict.fromkeys(INSULTS, UNCONFIRMED) | {entry: min(1.5, max(0.8, odds / usual)) for entry, odds in insults.items()}
    lengths = [n for n in STEM_LENGTHS if n]

    def classify(word: str) -> tuple[str, float] | None:
        found = [weights[k] for k in (word, *(word[:n] + "*" for n in lengths if len(word) > n)) if k in weights]
        return ("i", max(found)) if found else classes.get(word)

    class Symbols(dict):
        """What a piece between white space adds to its clause, and whether the clause ends with it."""

        def __missing__(self, piece: str):
            if len(self) > 500_000:
                self.clear()
            words = "".join(c if c.isalpha() else " " for c in piece.lower()).split()  # runs of letters, as learned
            tail = piece[max((i for i, c in enumerate(piece, 1) if c.isalnum()), default=0) :]
            found = [m for m in map(classify, words) if m], any(c in CLAUSE_ENDS for c in tail)
            self[piece] = found = found if any(found) else None
            return found

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import math

        symbols = Symbols()

        def of(text: str | None) -> float:
            total = near = worst = 0.0
            last, clause = 0, []
            pieces = f"{text or ''}\n".replace("\n", " . ").split()
            for place, found in enumerate(map(symbols.__getitem__, pieces)):
                if not found:
                    continue
                clause += found[0]
                if found[1] and clause:
                    weight = clause_weight(clause)
                    if any(w > UNCONFIRMED for _, w in clause):
                        total += weight
                    elif weight:
                        near = near * 0.5 ** ((place - last) / FADING_WORDS) + weight
                        last, worst = place, max(worst, near)
                    clause = []
            return 1 - math.exp(-total - worst)

        for batch in texts:
            yield pd.Series([of(t) for t in batch], dtype="float64")

    return F.pandas_udf(score, "double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % 5 == 0
