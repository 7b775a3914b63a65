"""Clean documents line by line, then reject those that lose too much text."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.llm.rows import row_key

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: A document that keeps less than this share of its words is rejected.
MIN_KEPT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower()
SEPARATORS = (b"|", b"\xc2\xbb", b"\xe2\x80\xba", b"\xe2\x80\xa2")  # bar, double and single angle, bullet
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"accept cookies",
    b"uses cookies", b"enable javascript", b"skip to content", b"click here to", b"sign up for our newsletter",
    b"lorem ipsum",
)


def line_fails(line: bytes, n_words: int) -> str | None:
    """The rule that a line with words breaks, if any.

    ``punctuation``: a fifth of its words carry symbols or doubled marks, or a longer line is
    in capitals. ``navigation``: menu separators between its words. ``boilerplate``: a short
    line with a phrase of page furniture.
    """
    separators = sum(map(line.count, SEPARATORS))
    if separators >= 2 and 5 * separators >= n_words:
        return "navigation"
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols >= 2 and 5 * symbols >= n_words or 5 * (line.count(b"!!") + line.count(b"??")) >= max(n_words, 2):
        return "punctuation"
    if n_words >= 6:
        capitals = len(line) - len(line.translate(None, CAPITALS))
        if 2 * capitals > len(line) - len(line.translate(None, LETTERS)):
            return "punctuation"
    if n_words <= 30 and any(phrase in line.lower() for phrase in BOILERPLATE):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    import numpy as np

    starts = len(words) - window + 1
    if starts < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(starts, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + starts]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(words) + 1, np.int64)
    found = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(twice, found, 1)
    np.add.at(twice, found + window, -1)
    return int((np.cumsum(twice)[:-1] > 0).sum())


def judge(text: bytes) -> tuple:
    """Counts and verdict for one text; see ``score_lines``."""
    words = text.split()  # for bytes: ASCII white space only
    n_words, lines, seen = len(words), [], set()
    lost = repeated_lines = 0
    for line in text.split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        repeated_lines += line in seen
        seen.add(line)
        if line_fails(line, n):
            lost += n
        else:
            lines.append(line)
    joined = b"".join(words)
    repeats = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    return (
        n_words, len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), repeated_lines, repeats,
        failed, not failed and n_words - lost >= MIN_KEPT_SHARE * n_words, lost, b"\n".join(lines).decode(),
    )


def score_lines(docs: DataFrame) -> DataFrame:
    """Judge every document by what its lines leave; one row for each input row.

    Returns ``doc_id, row_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_lost_words, clean_text``. ``base_failed``: under 20 words, or over
    30 % of them in 8-word runs that the text repeats. Otherwise lines that break a rule are
    removed, and the document is kept if half its words remain. A null text counts as
    empty and fails; other columns are ignored.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "n_lost_words", "clean_text")

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = zip(*(judge(t or b"") for t in batch.column("text").to_pylist()))
            columns = [pa.array(c) for c in found]
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row_key"), *columns], ["doc_id", "row_key", *names]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run,
        f"doc_id {id_type}, row_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, n_lost_words long, clean_text string",
    )
