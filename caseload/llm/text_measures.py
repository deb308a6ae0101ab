"""Counts over the words, lines and characters of whole texts, in built-in expressions alone."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.columns import WORD_PATTERN, let, text_or_empty

REPEAT_WINDOW = 5

# The commonest function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "a and in is of that the to with",
    "das der die ist mit nicht und von zu",
    "dans de des et la le les pour un",
    "con el en las los para por que y",
)

_WHITESPACE = " \t\n\x0b\x0c\r"
# The place of a word in its text fits into this many bits, as a text has under 2 GB.
_POSITION_BITS = 30


def _count_characters(text: Column, kind: str) -> Column:
    """How many characters of a text are in a class, given as it stands between square brackets."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))


def _window_hashes(words: Column) -> Column:
    """A hash of each window of `REPEAT_WINDOW` words, from windows that double in width."""

    def widened(hashes: Column, step: int) -> Column:
        own, later = (
            F.slice(hashes, start, F.size(hashes) - step) for start in (1, 1 + step)
        )
        return F.zip_with(own, later, lambda a, b: a.bitwiseXOR(F.shiftleft(b, width)))

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = let(hashes, partial(widened, step=step)), width + step
    return hashes


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key another has too. They must sort by their keys."""

    def twinned(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (key(F.get(ordered, place + step)) for step in (-1, 1))
            return (key(own) == before) | (key(own) == after)

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), twinned)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, the first included.

    Hashes show at little cost that most texts have no such window, and which windows of the others
    may be one. Only those are compared word for word. No step is quadratic in the text.
    """

    def window(mark: Column) -> Column:
        start = mark.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        own = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(own.alias("words"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, n: start - F.get(starts, n - 1))
        width = F.lit(REPEAT_WINDOW)
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, width)
        )

    def counted(hashes: Column) -> Column:
        marks = F.transform(
            hashes, lambda own, start: own.bitwiseAND(-1 << _POSITION_BITS) + start
        )
        suspects = _filter_duplicates(
            marks, lambda mark: F.shiftright(mark, _POSITION_BITS)
        )
        repeats = _filter_duplicates(
            F.transform(suspects, window), lambda own: own["words"]
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            let(F.sort_array(repeats["start"]), covered)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(_window_hashes(words), counted)
    ).otherwise(0)


def measure(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str | Column] = ("doc_id",),
    function_words: Sequence[str] = FUNCTION_WORDS,
) -> DataFrame:
    """For each row, the columns to `keep` and these counts over its whole text.

    `n_words`: runs of characters other than ASCII white space; `word_chars`: their code points.
    `n_symbols`: characters among `#*$%&|<>`; `n_letters`, `n_capitals`, `n_digits`: by Unicode.
    `n_lines`: lines with a word; `n_dup_lines`: those that equal an earlier one.
    `n_ended_lines`: lines that end like a sentence, in one mark.
    `n_repeat_words`: words in five-word windows that occur twice or more, the first included.
    `n_unlettered_words`: words without a letter; `n_function_words`: those among `function_words`.
    `n_mark_runs`: runs of two or more of the symbols, `!` and `?`.

    A null text counts as empty, and all its counts are 0. Nothing is shuffled.
    """
    body, words, lines, outline = map(F.col, ("body", "words", "lines", "outline"))
    known = sorted({word for group in function_words for word in group.split()})
    spaced = reduce(
        lambda own, space: F.replace(own, F.lit(space), F.lit(" ")),
        _WHITESPACE[1:],
        body,
    )
    texts = docs.select(
        F.struct(*keep).alias("kept"), text_or_empty(text).alias("body")
    )
    pieces = texts.withColumn("spaced", spaced).select(
        "*",
        F.array_remove(F.split("spaced", " "), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Each run of plain lower-case words becomes one letter, so later patterns read far less.
        F.regexp_replace("spaced", "[a-z][a-z ]*[a-z]", "a").alias("outline"),
    )
    word_chars = F.length(F.replace("spaced", F.lit(" "), F.lit("")))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": _count_characters(outline, "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(F.filter(lines, _ends_sentence)),
        "n_letters": word_chars - _count_characters(outline, r"^\p{L}\p{M} "),
        "n_capitals": _count_characters(outline, r"\p{Lu}"),
        "n_digits": _count_characters(outline, r"\p{Nd}"),
        "n_unlettered_words": F.regexp_count(
            outline, F.lit(r"(?<![^ ])[^\p{L} ]++(?![^ ])")
        ),
        "n_function_words": F.size(F.filter(words, lambda word: word.isin(known))),
        "n_mark_runs": F.regexp_count(outline, F.lit("[#*$%&|<>!?]{2,}")),
    }
    return pieces.select(
        "kept.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _ends_sentence(line: Column) -> Column:
    end = F.right(F.btrim(line, F.lit(_WHITESPACE + "\"')»”")), F.lit(2))
    return end.rlike(r"\A[^.!?][.!?。！？]")
