"""Quality rules: a text must be long enough, not repeat itself, and tokenize as prose does."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlake.llm.fertility import (
    DEFAULT_THRESHOLDS,
    FertilityThresholds,
    ThresholdsByVocabulary,
    FertilityMeter,
)
from meterlake.llm.support.pretokens import resolve_tokenizer_path
from meterlake.llm.support.rows import text_or_empty, with_fields
from meterlake.llm.support.texts import as_strings, block_slices, split_words
from meterlake.llm.text_measures import (
    CharacterClassCounter,
    count_duplicate_lines,
    count_duplicate_ngram_words,
)
from meterlake.operators.sizing import repartition_for_parsing

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, script string, breaches array<string>,
    fertility map<string, struct<n_tokens: long, tokens_per_word: double, chars_per_token: double,
                                 fallback_share: double, entropy: double>>"""


class _QualityEvaluator:
    """Measures blocks of texts inside one task."""

    def __init__(self, bands: ThresholdsByVocabulary, files: dict[str, bytes]) -> None:
        self._bands = bands
        self._characters = CharacterClassCounter()
        self._meters = {
            name: FertilityMeter(name, data) for name, data in files.items()
        }

    def _band(
        self, vocabulary: str, script: str, language: str | None
    ) -> FertilityThresholds:
        bands = self._bands[vocabulary]
        return bands.get(f"{script}/{language}") or bands.get(
            script, FertilityThresholds()
        )

    def verdicts(self, texts: pa.Array, languages: pa.Array) -> Iterator[dict]:
        """One row of measures and decisions for each text."""
        words = split_words(texts)
        strings = as_strings(texts)
        characters = list(map(self._characters, strings))
        distinct = as_strings(words.distinct)
        sizes = [one["word_chars"] for one in characters]
        measured = {
            name: meter(words.codes, distinct, sizes)
            for name, meter in self._meters.items()
        }
        counts = zip(
            words.codes.lengths().tolist(),
            count_duplicate_ngram_words(words.codes).tolist(),
        )

        for row, ((n_words, n_repeats), language) in enumerate(
            zip(counts, as_strings(languages))
        ):
            fertility = {name: found[row] for name, found in measured.items()}
            breaches = {
                measure
                for name, found in fertility.items()
                for measure in self._band(
                    name, characters[row]["script"], language
                ).breaches(found)
            }
            base_failed = (
                n_words < MIN_WORDS or 100 * n_repeats > MAX_REPEAT_PERCENT * n_words
            )
            yield characters[row] | {
                "n_words": n_words,
                "n_dup_lines": count_duplicate_lines(strings[row]),
                "n_repeat_words": n_repeats,
                "base_failed": base_failed,
                "kept": not base_failed and not breaches,
                "breaches": sorted(breaches),
                "fertility": fertility,
            }


def _compute_verdict(
    docs: DataFrame, bands: ThresholdsByVocabulary, tokenizer_dir: str | None
) -> Column:
    files = {
        name: Path(resolve_tokenizer_path(name, tokenizer_dir)).read_bytes()
        for name in bands
    }
    shared = docs.sparkSession.sparkContext.broadcast(files)
    arrow_type = to_arrow_type(DataType.fromDDL(_VERDICT_SCHEMA))

    @arrow_udf(_VERDICT_SCHEMA)
    def verdicts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        judge = _QualityEvaluator(bands, shared.value)
        for texts, languages in batches:
            for rows in block_slices(texts):
                yield pa.array(
                    list(judge.verdicts(texts[rows], languages[rows])), arrow_type
                )

    language = col("lang") if "lang" in docs.columns else lit(None)
    # Marked so that the optimizer does not copy the call into every use of a field.
    return verdicts.asNondeterministic()(text_or_empty(), language.cast("string"))


def assess_quality(
    docs: DataFrame,
    bands: ThresholdsByVocabulary = DEFAULT_THRESHOLDS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add the measures of each text and ``kept``, the decision. Nothing is shuffled.

    Words are runs of anything but ASCII white space. A text is ``base_failed`` with fewer than 20
    words, or with over 30 percent of them in eight-word windows that it has twice. ``fertility``
    holds its measures under each vocabulary of ``bands``, and ``breaches`` those that lie outside
    the band of its ``lang`` and ``script``. It is kept if it fails neither way.

    A null or empty text has no words and fails; long texts are measured whole. With a null, unknown
    or missing ``lang``, the script's band holds. Each row is judged by itself, so repeated rows
    stay. Other columns pass through, unless a measure has their name.
    """
    return with_fields(
        repartition_for_parsing(docs), _compute_verdict(docs, bands, tokenizer_dir)
    )


def drop_rejected(
    docs: DataFrame,
    bands: ThresholdsByVocabulary = DEFAULT_THRESHOLDS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """The rows that `assess` keeps, with no column added or changed."""
    return repartition_for_parsing(docs).where(
        _compute_verdict(docs, bands, tokenizer_dir)["kept"]
    )
