"""Document quality filtering based on the share of text that is content rather than boilerplate.

Each line is described by a few heuristic features. A conditional random field (CRF) labels a
document's lines jointly, so a short line surrounded by prose is labelled as content, while a
plausible line surrounded by boilerplate is not.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.examples import (
    Examples,
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
)
from coverline.llm.line_crf import LineCrf
from coverline.llm.running import Batches, map_batches
from coverline.llm.words import (
    STOP_WORDS,
    Words,
    split_batches,
    mix64,
    split_words,
    to_utf8_bytes,
    to_valid_utf8,
    hash_windows,
)

REPEAT_NGRAM_SIZE = 8
_SYMBOLS = b"#*$%&|<>"
# Words typical of legal notices and site boilerplate.
_BOILERPLATE_WORDS = (
    """© advertisement cookie cookies copyright licence license licensed login menu
newsletter policy privacy reserved rights subscribe terms unsubscribe""".split()
)

# Default feature weights before training; positive values favour content. Features are in [0, 1].
_RULE_WEIGHTS = {
    "bias": -0.5,
    "length": 2.5,
    "sentence_end": 1.5,
    "stop_words": 2.0,
    "symbol_words": -9.0,
    "shouted_words": -8.0,
    "number_words": -3.0,
    "echoed_words": -8.0,
    "repeated_words": -6.0,
    "repeated_line": -6.0,
    "notice_words": -12.0,
}
RULE_MODEL = LineCrf(np.array(list(_RULE_WEIGHTS.values())), np.eye(2))

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, content_chars long, boilerplate_lines array<int>"
)


class LineFeatures(NamedTuple):
    """Features of the lines that contain at least one word, plus raw counts for each text."""

    features: np.ndarray
    offsets: np.ndarray
    numbers: np.ndarray
    chars: np.ndarray
    counts: dict[str, np.ndarray]


def score_quality(
    documents: DataFrame,
    model: LineCrf = RULE_MODEL,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics and filter flags for each ``doc_id, text`` row, without a shuffle.

    Returns ``doc_id`` and:

    - ``n_words`` and ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of ``#*$%&|<>`` characters
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: number of words in an 8-gram that occurs more than once in the text
    - ``base_failed``: whether the text has too few words or too many repeated words
    - ``kept``: whether the base checks pass and ``content_share`` meets ``min_content_share``
    - ``content_share``: fraction of word characters that are in content lines
    - ``n_lines``: number of lines that contain a word
    - ``boilerplate_lines``: zero-based indices of the boilerplate lines among all lines

    A null or empty text has zero counts and fails. Thresholds are inclusive. Texts are never
    truncated, duplicate rows are preserved, and empty input gives an empty result.
    """
    texts = documents.select("doc_id", to_valid_utf8())

    def compute_metrics(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            lines = extract_line_features(batch["text"])
            is_content = model.decode(lines.features, lines.offsets)
            boilerplate_offsets = ragged.lengths_to_offsets(
                ragged.segment_sums(~is_content, lines.offsets)
            )
            line_metrics = {
                "n_lines": np.diff(lines.offsets),
                "content_chars": ragged.segment_sums(
                    lines.chars * is_content, lines.offsets
                ),
                "boilerplate_lines": ragged.to_list_array(
                    lines.numbers[~is_content], boilerplate_offsets
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | lines.counts | line_metrics
            )

    metrics = map_batches(
        texts,
        compute_metrics,
        f"{texts.drop('text').schema.toDDL()}, {_METRICS_SCHEMA}",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = F.coalesce(F.try_divide("content_chars", "word_chars"), F.lit(0.0))
    return metrics.select(
        *metrics.columns[:6],
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "n_lines",
        "boilerplate_lines",
    )


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(documents=1000, text_bytes=4 << 20),
) -> LineCrf:
    """Train the CRF on document-level ``labels`` (``doc_id, label``), where 1 is good and 0 is bad.

    Every line inherits its document's label. Training uses a sample capped by ``limits``. Unless
    both labels occur there is nothing to learn, so ``RULE_MODEL`` is returned.
    """
    return fit_on_executor(
        sample_labelled_documents(documents, labels, limits), _fit_to_documents
    )


def _fit_to_documents(examples: Examples) -> LineCrf:
    if len({label for _, label in examples}) < 2:
        return RULE_MODEL
    model = fit_to_lines(
        [(text, [label] * (text.count("\n") + 1)) for text, label in examples]
    )
    # These labels are constant within a document, so transitions cannot be learned from them.
    return model._replace(transitions=RULE_MODEL.transitions)


def fit_to_lines(examples: Sequence[tuple[str, Sequence[int]]]) -> LineCrf:
    """Train the CRF on texts with one label per line, where 1 is content."""
    lines = extract_line_features(
        pa.array([text for text, _ in examples], pa.large_string())
    )
    positions = zip(
        ragged.offsets_to_parent_indices(lines.offsets), lines.numbers, strict=True
    )
    labels = np.array(
        [examples[text_index][1][line_number] for text_index, line_number in positions]
    )
    return RULE_MODEL.fit(lines.features, lines.offsets, labels)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute features for each line that contains a word."""
    all_lines, line_offsets = ragged.from_list_array(pc.split_pattern(texts, "\n"))
    words = split_words(all_lines)
    text_word_offsets = words.offsets[line_offsets]
    has_words = np.diff(words.offsets) > 0
    line_word_offsets = np.append(words.offsets[:-1][has_words], len(words.codes))
    text_indices = ragged.offsets_to_parent_indices(line_offsets)[has_words]
    offsets = ragged.lengths_to_offsets(ragged.segment_sums(has_words, line_offsets))
    n_words = np.diff(line_word_offsets)

    def sum_per_line(vocabulary_values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(vocabulary_values[words.codes], line_word_offsets)

    word_features = _compute_word_features(words.vocabulary)
    in_repeated_ngram = _flag_repeated_ngrams(words, text_word_offsets)
    repeats_previous = ~ragged.run_start_mask(words.codes)
    repeats_previous[line_word_offsets[:-1]] = False
    line_codes = all_lines.filter(has_words).dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(text_indices), bool)
    is_duplicate[np.unique(text_indices << 32 | line_codes, return_index=True)[1]] = (
        False
    )
    char_counts = sum_per_line(word_features["chars"])

    features = {
        "bias": np.ones(len(text_indices)),
        "length": np.log(n_words) / np.log(30),
        "sentence_end": word_features["sentence_end"][
            words.codes[line_word_offsets[1:] - 1]
        ],
        "stop_words": 4 * sum_per_line(word_features["stop"]) / n_words,
        "symbol_words": 3 * sum_per_line(word_features["symbols"] > 0) / n_words,
        "shouted_words": sum_per_line(word_features["shouted"]) / n_words,
        "number_words": sum_per_line(word_features["number"]) / n_words,
        "echoed_words": ragged.segment_sums(repeats_previous, line_word_offsets)
        / n_words,
        "repeated_words": ragged.segment_sums(in_repeated_ngram, line_word_offsets)
        / n_words,
        "repeated_line": is_duplicate,
        "notice_words": 4 * sum_per_line(word_features["notice"]) / n_words,
    }
    counts = {
        "n_words": np.diff(text_word_offsets),
        "word_chars": ragged.segment_sums(char_counts, offsets),
        "n_symbols": ragged.segment_sums(
            sum_per_line(word_features["symbols"]), offsets
        ),
        "n_dup_lines": ragged.segment_sums(is_duplicate, offsets),
        "n_repeat_words": ragged.segment_sums(in_repeated_ngram, text_word_offsets),
    }
    feature_matrix = np.minimum(
        np.column_stack([features[name] for name in _RULE_WEIGHTS]), 1
    )
    line_numbers = (np.flatnonzero(has_words) - line_offsets[text_indices]).astype(
        np.int32
    )
    return LineFeatures(feature_matrix, offsets, line_numbers, char_counts, counts)


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_bytes(vocabulary)
    normalized = pc.ascii_trim(pc.ascii_lower(vocabulary), ".,;:!?()\"'")

    def build_byte_lookup(byte_values: Sequence[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))

    def count_bytes(byte_values: Sequence[int]) -> np.ndarray:
        return ragged.segment_sums(build_byte_lookup(byte_values)[data], offsets)

    def is_in(word_list: Sequence[str]) -> np.ndarray:
        return pc.is_in(
            normalized, pa.array(list(word_list), normalized.type)
        ).to_numpy(zero_copy_only=False)

    n_upper = count_bytes(range(ord("A"), ord("Z") + 1))
    n_lower = count_bytes(range(ord("a"), ord("z") + 1))
    return {
        "chars": np.diff(offsets) - count_bytes(range(0x80, 0xC0)),
        "symbols": count_bytes(_SYMBOLS),
        "shouted": ((n_upper > 1) & (n_lower == 0)) | (count_bytes(b"!") > 1),
        "number": count_bytes(b"0123456789") > 0,
        "sentence_end": build_byte_lookup(b'.?!"')[data[offsets[1:] - 1]],
        "stop": is_in(STOP_WORDS),
        "notice": is_in(_BOILERPLATE_WORDS),
    }


def _flag_repeated_ngrams(words: Words, text_word_offsets: np.ndarray) -> np.ndarray:
    """Flag the words in any n-gram of size ``REPEAT_NGRAM_SIZE`` that repeats within its text."""
    ngram_counts = np.maximum(np.diff(text_word_offsets) - REPEAT_NGRAM_SIZE + 1, 0)
    starts = ragged.concat_ranges(text_word_offsets[:-1], ngram_counts)
    hashes = mix64(
        ragged.offsets_to_parent_indices(text_word_offsets) << 32 | words.codes
    )
    is_unique, _ = ragged.find_singletons_and_duplicates(
        hash_windows(hashes, REPEAT_NGRAM_SIZE)[starts]
    )
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    in_repeated_ngram[
        (starts[~is_unique, None] + np.arange(REPEAT_NGRAM_SIZE)).ravel()
    ] = True
    return in_repeated_ngram
