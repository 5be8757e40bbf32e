"""Word-level language identification with support for code-switching.

A conditional random field (CRF) combines each word's affixes, character n-grams and lexicon entry with a learned
transition cost. Corpora have only document-level labels, so training data is synthesized by splicing word sequences
from documents in different languages. Training uses a bounded sample; inference reads every word and needs no shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from triagelake.llm import chain_crf
from triagelake.llm.batches import (
    map_texts,
    lengths_to_offsets,
    to_list_array,
    valid_utf8_text,
)
from triagelake.llm.frames import sample_per_group, unused_column_names

UNDETERMINED = "und"
EXCERPTS_PER_LANGUAGE = 400
EXCERPT_CHARACTERS = 1200
MAX_LANGUAGES = 200
MIN_CERTAINTY = 0.5

_SLICE_BYTES_TIMES_LANGUAGES = 6 * 1024 * 1024
_MEAN_RUN_WORDS = 20
_SENTENCE_WORDS = 48
_MIN_BATCHES = 24
_MAX_BATCH_SENTENCES = 128


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF and its languages in label order. The weights take one megabyte per language."""

    languages: tuple[str, ...]
    field: chain_crf.ChainCrf


def train_language_model(
    labelled_docs: DataFrame,
    excerpts_per_language: int = EXCERPTS_PER_LANGUAGE,
    excerpt_characters: int = EXCERPT_CHARACTERS,
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Samples up to ``excerpts_per_language`` distinct excerpts of ``excerpt_characters`` for each of at most
    `MAX_LANGUAGES` languages. Each excerpt's offset is derived from the text's hash, and duplicate texts count once.
    If there is no training data, the model's only language is `UNDETERMINED`.
    """
    max_offset = greatest(length("text") - excerpt_characters, lit(0))
    start = pmod(xxhash64("text"), max_offset + 1).cast("int") + 1
    excerpts = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        substring(valid_utf8_text(), start, excerpt_characters).alias("excerpt"),
    )
    sample = sample_per_group(excerpts, ["lang"], "excerpt", excerpts_per_language)
    rows = sample.orderBy("lang", "draw").take(
        MAX_LANGUAGES * excerpts_per_language + 1
    )
    languages = tuple(dict.fromkeys(row.lang for row in rows)) or (UNDETERMINED,)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    batches = _build_code_switched_batches(
        [(row.excerpt, languages.index(row.lang)) for row in rows]
    )
    return LanguageModel(languages, chain_crf.fit(batches, len(languages)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus each text's ``lang_pred``, ``certainty``, ``score`` and ``segments``.

    The score is the expected fraction of words in the predicted language; ties go to the language that sorts first.
    Certainty is the mean probability of each word's most likely label: high for a mix of known languages, and low for
    an unseen script. A segment is a run of words with the same ``lang``; its ``start`` and ``end`` index only the
    words that contain a letter. A text without letters is `UNDETERMINED` with score and certainty 0. Predictions depend
    only on the text, so ids and duplicate rows have no effect.
    """
    output_schema = "lang_pred string, certainty double, score double, segments array<struct<lang string, start int, end int>>"
    return map_texts(
        docs,
        partial(_predict_languages, model),
        output_schema,
        keep,
        slice_bytes=_slice_bytes(model),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_certainty: float = MIN_CERTAINTY,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that contain letters, meet ``min_certainty`` and are predicted as one of ``languages``, if given."""
    lang_col, certainty_col = unused_column_names(docs, "predicted", "certainty")
    output_schema = f"{lang_col} string, {certainty_col} double"
    predictions = map_texts(
        docs,
        lambda texts: _predict_languages(model, texts)[:2],
        output_schema,
        docs.columns,
        slice_bytes=_slice_bytes(model),
    )
    matches_language = (
        lit(True) if languages is None else col(lang_col).isin(list(languages))
    )
    return predictions.filter(
        (col(certainty_col) > 0)
        & (col(certainty_col) >= min_certainty)
        & matches_language
    ).drop(lang_col, certainty_col)


def _slice_bytes(model: LanguageModel) -> int:
    return _SLICE_BYTES_TIMES_LANGUAGES // max(4, len(model.languages))


def _build_code_switched_batches(
    excerpts: Sequence[tuple[str, int]],
) -> list[tuple[chain_crf.Sentences, np.ndarray]]:
    """Build training batches by splitting excerpts into random-length chunks and shuffling them into sentences.

    Lines that appear under multiple languages are dropped as boilerplate, since the document label does not apply.
    """
    rng = np.random.default_rng(0)
    labelled_lines = {
        (line, label) for excerpt, label in excerpts for line in excerpt.splitlines()
    }
    labels_per_line = Counter(line for line, _ in labelled_lines)
    chunks = []
    for excerpt, label in excerpts:
        clean_text = " ".join(
            line for line in excerpt.splitlines() if labels_per_line[line] == 1
        )
        words = [
            word for word in clean_text.split() if any(map(str.isalpha, word.lower()))
        ]
        chunks += [
            (chunk, label)
            for chunk in batched(words, int(rng.geometric(1 / _MEAN_RUN_WORDS)))
        ]
    labelled_words = [
        (word, chunks[index][1])
        for index in rng.permutation(len(chunks))
        for word in chunks[index][0]
    ]
    sentences = list(batched(labelled_words, _SENTENCE_WORDS))
    return [
        (
            chain_crf.tokenize_sentences(
                pa.array([" ".join(word for word, _ in sentence) for sentence in batch])
            ),
            np.array([label for sentence in batch for _, label in sentence]),
        )
        for batch in batched(
            sentences, min(_MAX_BATCH_SENTENCES, len(sentences) // _MIN_BATCHES + 1)
        )
    ]


def _predict_languages(model: LanguageModel, texts: pa.Array) -> list:
    sentences = chain_crf.tokenize_sentences(texts)
    marginals = model.field.marginals(sentences)
    offsets = lengths_to_offsets(sentences.lengths)
    has_words = sentences.lengths > 0
    text_starts = offsets[:-1][has_words]

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        means = np.zeros((len(texts), word_values.shape[1]))
        means[has_words] = (
            np.add.reduceat(word_values, text_starts, dtype=float)
            / sentences.lengths[has_words, None]
        )
        return means

    scores = mean_per_text(marginals)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    predicted = lang_codes.take(
        np.where(has_words, scores.argmax(axis=1), len(model.languages))
    )

    labels = marginals.argmax(axis=1)
    certainty = mean_per_text(
        np.take_along_axis(marginals, labels[:, None], axis=1)
    ).ravel()
    is_segment_start = labels != np.roll(labels, 1)
    is_segment_start[text_starts] = True
    starts = np.flatnonzero(is_segment_start)
    segment_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(segment_offsets))
    fields = [
        lang_codes.take(labels[starts]),
        starts - base_offsets,
        np.append(starts, len(labels))[1:] - base_offsets,
    ]
    segments = to_list_array(
        pa.StructArray.from_arrays(fields, ["lang", "start", "end"]), segment_offsets
    )
    return [predicted, certainty.round(4), scores.max(axis=1).round(4), segments]
