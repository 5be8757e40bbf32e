"""Fuzzy matching of abbreviated or misspelt organisation names to providers.

Matching has two steps:

1. Each word is spell-corrected against the vocabulary of provider names. A word may be truncated, or have one
   letter substituted, deleted, inserted or transposed with its neighbour. If several corrections tie, an extra
   name variant is generated with a wildcard that matches all of them.
2. After expanding abbreviations, singularising and removing stop words, the corrected name matches a provider name
   if the two are equal, or become equal when one drops its trailing words or any single word. Word order may
   differ, but such a match ranks below one in the same order.

There is no pairwise comparison of names. Each step generates match keys for the allowed edits, aggregates the
provider side to one row per key, and equi-joins on that key. Cost is therefore linear in the number of names,
and a hot key shared by a third of all providers still contributes only one row to the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    overlay,
    posexplode,
    rank,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from triagelake.identity.aliases import filter_detail_aliases, filter_provider_aliases
from triagelake.identity.crosswalk import find_name_candidates
from triagelake.operators.joins import null_safe_join, bloom_semi_join
from triagelake.session import create_literal_df
from triagelake.sources.scratch import materialise

# Common abbreviations in hospital names, and stop words that do not help identify a provider.
ABBREVIATIONS = {
    "ctr": "centre",
    "gen": "general",
    "hosp": "hospital",
    "miu": "minor injury unit",
    "st": "saint",
    "univ": "university",
    "utc": "urgent treatment centre",
    "wic": "walk in centre",
}
STOP_WORDS = ("and", "foundation", "of", "the", "trust")

# Shorter prefixes are too ambiguous to identify a truncated word.
MIN_PREFIX_LENGTH = 3

# Names scoring below this threshold share little more than one word.
MIN_SIMILARITY = 0.3


def propose_providers(aliases: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the best-matching provider for each name of the codes that the crosswalk left unmatched."""
    unmatched_codes = crosswalk.filter(col("matched_by") == "none").select(
        "detail_code"
    )
    query_names = materialise(
        filter_detail_aliases(aliases)
        .dropna()
        .join(unmatched_codes, "detail_code", "left_semi")
    )
    return match_names(query_names, aliases).withColumnRenamed("name", "detail_name")


def match_names(query_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join each row to the provider that best matches its normalised ``name``.

    Full-name matches rank first, then those with the most shared words. ``similarity`` is an edit-distance score from
    0 to 1, computed after expanding abbreviations. ``candidates`` counts the providers tied for best, one of which is
    returned. ``status`` is ``ambiguous`` for several candidates, ``proposed`` for exactly one (``weak`` if it scores
    below `MIN_SIMILARITY`), and ``none`` if nothing matches.
    """
    provider_names = filter_provider_aliases(aliases).dropna()
    matches = _find_best_matches(
        *_build_name_variants(query_names.select("name").distinct(), provider_names)
    )

    candidates = zeroifnull("candidates")
    similarity = _similarity("name", "provider.name")
    status = (
        when(candidates > 1, "ambiguous")
        .when(candidates == 0, "none")
        .when(similarity < MIN_SIMILARITY, "weak")
        .otherwise("proposed")
    )
    return null_safe_join(query_names, matches, ["name"]).select(
        *query_names.columns,
        "provider.provider_code",
        col("provider.name").alias("provider_name"),
        similarity.alias("similarity"),
        candidates.alias("candidates"),
        status.alias("status"),
    )


def _similarity(*name_cols: str) -> Column:
    """Return the normalised Levenshtein similarity in original or sorted word order, whichever is higher."""

    def levenshtein_similarity(*word_lists: Column) -> Column:
        left, right = (array_join(words, "_") for words in word_lists)
        return 1 - levenshtein(left, right) / greatest(length(left), length(right))

    normalized = [_normalize_words(split(name_col, "_")) for name_col in name_cols]
    return F.round(
        greatest(
            levenshtein_similarity(*normalized),
            levenshtein_similarity(*map(sort_array, normalized)),
        ),
        6,
    )


def _normalize_words(words: Column) -> Column:
    """Remove stop words (unless no words would remain), singularise and expand abbreviations."""
    expansions = map_from_arrays(
        lit(list(ABBREVIATIONS)),
        lit([phrase.split() for phrase in ABBREVIATIONS.values()]),
    )
    content_words = F.filter(words, lambda word: ~word.isin(*STOP_WORDS))
    singular = transform(
        when(size(content_words) > 0, content_words).otherwise(words),
        lambda word: regexp_replace(regexp_replace(word, r"\Bies$", "y"), r"\Bs$", ""),
    )
    return flatten(
        transform(singular, lambda word: coalesce(expansions[word], array(word)))
    )


def _build_name_variants(
    query_names: DataFrame, provider_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the query names and the provider names, each with one row of ``words`` per name variant."""
    words = query_names.select(
        "name", posexplode(split("name", "_")).alias("position", "word")
    )
    provider_words = provider_names.select(
        "provider_code", "name", explode(_tokenization_variants("name")).alias("words")
    )
    corrections = materialise(
        _find_spelling_corrections(words.select("word").distinct(), provider_words)
    )
    word_struct = struct(
        "position", coalesce("correction", "word").alias("word"), "wildcards"
    )
    corrected = (
        null_safe_join(words, corrections, ["word"])
        .groupBy("name")
        .agg(array_sort(collect_list(word_struct)).alias("placed"))
        .select("name", col("placed.word").alias("words"), "placed")
    )
    query_wildcards = corrected.select("name", "words", inline("placed")).withColumn(
        "wildcard", explode("wildcards")
    )

    used_wildcards = corrections.select(
        explode("wildcards").alias("wildcard")
    ).distinct()
    provider_wildcards = (
        _word_deletion_variants(
            provider_words.select("*", posexplode("words").alias("position", "word")),
            cut_off=True,
        )
        .withColumn("wildcard", _wildcard("altered"))
        .join(used_wildcards, "wildcard", "left_semi")
    )
    wildcard_words = transform(
        "words",
        lambda word, i: when(i == col("position"), col("wildcard")).otherwise(word),
    )
    return (
        corrected.drop("placed").union(query_wildcards.select("name", wildcard_words)),
        provider_words.union(
            provider_wildcards.select("provider_code", "name", wildcard_words)
        ),
    )


def _tokenization_variants(name_col: str) -> Column:
    """Tokenize a name, adding variants that rejoin words split at an accent or hyphen: ``h_pital``, ``walk_in``."""
    rejoined = (
        regexp_replace(name_col, pattern, "$1")
        for pattern in ("(?<![^_])([^_])_", "_([^_]{1,2})(?![^_])")
    )
    return transform(
        array_distinct(array(name_col, *rejoined)), lambda variant: split(variant, "_")
    )


def _find_spelling_corrections(
    words: DataFrame, provider_words: DataFrame
) -> DataFrame:
    """Pick each ``word``'s ``correction`` by fewest edits, then frequency, adding ``wildcards`` if edit counts tie."""
    builtin_words = create_literal_df(
        words.sparkSession,
        [(word,) for word in (*ABBREVIATIONS, *STOP_WORDS)],
        {"word": "string"},
    )
    vocabulary = (
        provider_words.select(explode("words").alias("word"))
        .union(builtin_words)
        .groupBy("word")
        .count()
    )
    sort_key = struct((-col("count")).alias("rarity"), "word")
    deletion_index = (
        _word_deletion_variants(vocabulary, cut_off=True)
        .groupBy("form", col("altered").alias("meant_altered"))
        .agg(F.min(sort_key).alias("commonest"), F.max(sort_key).alias("rarest"))
    )
    # Window partitions stay small: a few rows per letter of the word.
    edit_count_window = Window.partitionBy("word").orderBy(
        col("altered") + col("meant_altered")
    )
    wildcards = when(
        F.min("commonest") != F.max("rarest"), collect_set(_wildcard("meant_altered"))
    )
    return (
        null_safe_join(
            _word_deletion_variants(words, cut_off=False),
            deletion_index,
            ["form"],
            "inner",
        )
        .withColumn("rank", rank().over(edit_count_window))
        .filter(col("rank") == 1)
        .groupBy("word")
        .agg(
            F.min("commonest")["word"].alias("correction"), wildcards.alias("wildcards")
        )
    )


def _wildcard(edit_count_col: str) -> Column:
    """Build a wildcard token for all vocabulary words that reduce to ``form`` with the given number of edits."""
    return concat_ws("?", "form", edit_count_col)


def _word_deletion_variants(words: DataFrame, cut_off: bool) -> DataFrame:
    """Explode each ``word`` into itself, its single-letter deletions and, if ``cut_off`` is set, its prefixes."""
    word, position = col("word"), col("place")
    variants = [overlay(word, lit(""), position, 1)]
    if cut_off:
        variants.append(F.left(word, greatest(position, lit(MIN_PREFIX_LENGTH))))
    return (
        words.withColumn("place", explode(sequence(lit(1), length(word) + 1)))
        .withColumn("form", explode(array(*variants)))
        .withColumn("altered", (col("form") != word).cast("int"))
    )


def _find_best_matches(
    query_variants: DataFrame, provider_variants: DataFrame
) -> DataFrame:
    """For each matched ``name``, return the number of top-ranked ``candidates`` and one such ``provider``."""
    query_variants, provider_variants = (
        materialise(df.distinct().withColumn("words", _normalize_words(col("words"))))
        for df in (query_variants, provider_variants)
    )
    is_whole = col("is_whole")
    provider_is_whole = col("provider_is_whole")
    provider_keys = _candidate_match_keys(provider_variants, query_variants).select(
        "provider_code", "name", "form", is_whole.alias("provider_is_whole")
    )
    provider_keys = materialise(
        provider_keys.withColumn("fit", concat_ws("/", "form", "provider_is_whole"))
    )
    provider_lookup = provider_keys.groupBy("form", "provider_is_whole", "fit").agg(
        F.min(struct("provider_code", "name")).alias("provider")
    )
    # Window partitions stay small: a few rows per variant and word of the name.
    rank_window = Window.partitionBy("name").orderBy(
        ~(is_whole & provider_is_whole), -size("kept"), "in_any_order"
    )
    best_matches = materialise(
        null_safe_join(
            _candidate_match_keys(query_variants, provider_variants),
            provider_lookup,
            ["form"],
            "inner",
        )
        .filter(is_whole | provider_is_whole)
        .select("name", "fit", "provider", rank().over(rank_window).alias("rank"))
        .filter(col("rank") == 1)
    )
    # Reuse the crosswalk's provider count: names take the role of codes, and their best match keys that of names.
    candidates = bloom_semi_join(provider_keys, best_matches, ["fit"])
    key_aliases = best_matches.select("name", "fit", lit(False)).union(
        candidates.select("provider_code", "fit", lit(True))
    )
    counts = find_name_candidates(
        key_aliases.distinct().toDF("code", "name", "is_provider")
    )
    selected_providers = best_matches.groupBy("name").agg(
        F.min("provider").alias("provider")
    )
    return selected_providers.join(
        counts.select(col("detail_code").alias("name"), "candidates"), "name"
    )


def _candidate_match_keys(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Generate match keys for each name in full, without its trailing words and without any single word.

    A shortened name can only match a full name in ``other_names``, so most are pruned before any write or shuffle.
    """
    words, position = col("words"), col("place")
    one_word_removed = concat(
        F.slice(words, 1, position - 1), F.slice(words, position + 1, size(words))
    )
    shortened = (
        names.withColumn("place", explode(sequence(lit(1), size(words))))
        .withColumn(
            "kept", explode(array(F.slice(words, 1, position), one_word_removed))
        )
        .filter(size("kept") < size(words))
    )
    full_keys, other_full_keys = (
        _build_match_keys(df.withColumn("kept", words)) for df in (names, other_names)
    )
    return full_keys.unionByName(
        bloom_semi_join(
            _build_match_keys(shortened.drop("place")), other_full_keys, ["form"]
        )
    )


def _build_match_keys(names: DataFrame) -> DataFrame:
    """Build two join keys from the ``kept`` words: concatenated to ignore spacing, and sorted to ignore order."""
    match_key = when(col("in_any_order"), sort_array("kept").cast("string")).otherwise(
        array_join("kept", "")
    )
    exploded = names.withColumn("in_any_order", explode(lit([False, True])))
    return exploded.withColumns(
        {"form": match_key, "is_whole": size("kept") == size("words")}
    )
