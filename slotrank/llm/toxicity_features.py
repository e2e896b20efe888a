"""Dense text features for the toxicity classifier.

String operations run once per distinct token in a batch, and the results are mapped back to the texts by index.
Features use a fixed list of insults and a learned lexicon of words and stems that occur mostly in toxic texts.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotrank.llm.ragged import Ragged, lengths_to_offsets, run_starts

# Common insults and forms of "you" in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool freak fuck fucking garbage hate idiot idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly useless worthless
    abschaum arschloch depp dummkopf trottel versager vollidiot
    abruti connard connasse crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()
SECOND_PERSON = """
    you your yours yourself yourselves you're youre u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()

# Character substitutions used to get an insult past a word filter.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5, 6, 7)
# The minimum smoothed toxic rate that a learned term needs for each tier.
TIERS = (0.5, 0.65, 0.8, 0.92)
PRIOR_TEXTS = 2
NEAR_WORDS = 3

FEATURE_NAMES = (
    "lexicon_count",
    "lexicon_density",
    "insult_count",
    "insult_density",
    *(
        f"learned_{measure}_{tier}"
        for tier in TIERS
        for measure in ("count", "density")
    ),
    "strongest_term",
    "second_person_density",
    "second_person_near_count",
    "second_person_closeness",
    "capital_share",
    "shouted_word_share",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_word_rate",
    "obfuscated_insult_count",
    "log_words",
)


class Lexicon(NamedTuple):
    """Learned terms with their document frequencies in the toxic training texts and in all training texts."""

    terms: pa.Array
    n_toxic: np.ndarray
    n_texts: np.ndarray
    base_rate: float


class Tokens(NamedTuple):
    """A dictionary-encoded batch of tokenized texts.

    ``texts`` holds indices into the ``distinct`` tokens. ``words`` holds the same tokens, lowercased and stripped of
    surrounding punctuation.
    """

    distinct: pa.Array
    words: pa.Array
    texts: Ragged


def tokenize(texts: pa.Array) -> Tokens:
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(texts.cast(pa.string()))
    )
    encoded = token_lists.flatten().dictionary_encode()
    words = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary), string.punctuation + "¡¿«»„“”‘’…"
    )
    token_ids = Ragged(
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )
    return Tokens(encoded.dictionary, words, token_ids)


def extract_terms(words: pa.Array) -> pa.Array:
    """Return the full words with a trailing space, then their stems of each length; null where a word is too short."""
    lengths = pc.utf8_length(words)
    full_words = pc.if_else(
        pc.greater(lengths, 0), pc.binary_join_element_wise(words, "", " "), None
    )
    stems = [
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in STEM_LENGTHS
    ]
    return pa.concat_arrays([full_words, *stems])


def count_terms(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Compute each term's document frequency in the toxic texts and in all texts."""
    tokens = tokenize(texts)
    terms = extract_terms(tokens.words).dictionary_encode()
    term_ids_by_token = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, len(tokens.words))
    )
    keys = (
        term_ids_by_token[:, tokens.texts.data] << 32 | tokens.texts.owners()
    ).ravel()
    keys = np.sort(keys[keys >= 0])
    term_ids, text_ids = np.divmod(keys[run_starts(keys)], 2**32)
    n_texts = np.bincount(term_ids, minlength=len(terms.dictionary))
    n_toxic = np.bincount(term_ids[labels[text_ids] == 1], minlength=len(n_texts))
    return pa.record_batch(
        [terms.dictionary, n_toxic, n_texts], ["term", "n_toxic", "n_texts"]
    )


def smoothed_toxic_rate(n_toxic, n_texts, base_rate: float):
    """Return the toxic rate of texts containing a term, smoothed towards ``base_rate``. Accepts arrays or columns."""
    return (n_toxic + PRIOR_TEXTS * base_rate) / (n_texts + PRIOR_TEXTS)


def _term_strengths(
    tokens: Tokens, lexicon: Lexicon, training_labels: np.ndarray | None
) -> np.ndarray:
    """Return the highest toxic rate among the terms of each token in each text."""
    lexicon_ids = (
        pc.index_in(extract_terms(tokens.words), lexicon.terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(tokens.words))
    )
    positions = np.flatnonzero((lexicon_ids >= 0).any(axis=0)[tokens.texts.data])
    lexicon_ids = lexicon_ids[:, tokens.texts.data[positions]]
    n_toxic = lexicon.n_toxic[lexicon_ids]
    n_texts = lexicon.n_texts[lexicon_ids]
    if training_labels is not None:
        n_toxic = n_toxic - training_labels[tokens.texts.owners()[positions]]
        n_texts = n_texts - 1
    toxic_rates = smoothed_toxic_rate(n_toxic, n_texts, lexicon.base_rate)
    strengths = np.zeros(len(tokens.texts.data))
    strengths[positions] = np.where(
        (lexicon_ids >= 0) & (n_toxic > 1) & (toxic_rates >= TIERS[0]), toxic_rates, 0
    ).max(axis=0)
    return strengths


def _is_in_word_list(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return np.array(pc.is_in(words, pa.array(word_list)))


def _detect_obfuscated_insults(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flag words that mix letters with digits or symbols, and those among them that are insults ("1d10t", "s.c.u.m")."""
    is_obfuscated = np.array(
        pc.match_substring_regex(words, r"\pL[\d@$!*._-]+\pL|^\d\pL|\pL\d$")
    )
    normalized = pc.replace_substring_regex(words.filter(is_obfuscated), r"[*._-]", "")
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    is_insult = np.zeros(len(words), bool)
    is_insult[is_obfuscated] = _is_in_word_list(normalized, INSULTS)
    return is_obfuscated, is_insult


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance from each position to the nearest target in the same text, or infinity if there is none."""
    distances = np.full(len(positions), np.inf)
    if len(targets):
        next_indices = np.searchsorted(targets, positions)
        for nearest in targets.take([next_indices - 1, next_indices], mode="clip"):
            np.minimum(
                distances,
                abs(nearest - positions),
                out=distances,
                where=text_ids[nearest] == text_ids[positions],
            )
    return distances


def features(
    texts: pa.Array, lexicon: Lexicon, training_labels: np.ndarray | None = None
) -> np.ndarray:
    """Build the feature matrix, with one row per text and columns in ``FEATURE_NAMES`` order.

    For texts the lexicon was learned from, pass ``training_labels`` to use leave-one-out term counts, which avoids
    target leakage.
    """
    tokens = tokenize(texts)
    token_ids = tokens.texts.data
    text_ids = tokens.texts.owners()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return Ragged(values, tokens.texts.offsets).sums()

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids[positions], values)
        return maxima

    def count_chars(pattern: str) -> np.ndarray:
        return sum_per_text(
            pc.count_substring_regex(tokens.distinct, pattern).to_numpy()[token_ids]
        )

    lengths = pc.utf8_length(tokens.distinct).to_numpy()
    n_words = np.maximum(tokens.texts.lengths, 1)
    n_chars = np.maximum(sum_per_text(lengths[token_ids]), 1)
    is_obfuscated, is_obfuscated_insult = _detect_obfuscated_insults(tokens.words)
    is_insult = (_is_in_word_list(tokens.words, INSULTS) | is_obfuscated_insult)[
        token_ids
    ]
    is_second_person = _is_in_word_list(tokens.words, SECOND_PERSON)[token_ids]
    is_all_caps = np.array(pc.utf8_is_upper(tokens.distinct)) & (lengths > 1)
    strengths = _term_strengths(tokens, lexicon, training_labels)
    is_hit = is_insult | (strengths >= TIERS[1])
    hit_positions = np.flatnonzero(is_hit)
    learned_positions = np.flatnonzero(strengths)
    pronoun_distances = _nearest_target_distances(
        hit_positions, np.flatnonzero(is_second_person), text_ids
    )

    counts = [
        sum_per_text(is_hit),
        sum_per_text(is_insult),
        *(sum_per_text(strengths >= tier) for tier in TIERS),
    ]
    columns = [
        *(measure for count in counts for measure in (count, count / n_words)),
        max_per_text(learned_positions, strengths[learned_positions]),
        sum_per_text(is_second_person) / n_words,
        np.bincount(
            text_ids[hit_positions[pronoun_distances <= NEAR_WORDS]],
            minlength=len(texts),
        ),
        max_per_text(hit_positions, 1 / np.maximum(pronoun_distances, 1)),
        count_chars(r"\p{Lu}") / n_chars,
        sum_per_text(is_all_caps[token_ids]) / n_words,
        count_chars(r"[!?]") / n_words,
        count_chars(r"[\pP\pS]") / n_chars,
        sum_per_text(is_obfuscated[token_ids]) / n_words,
        sum_per_text(is_obfuscated_insult[token_ids]),
        np.log(n_words),
    ]
    return np.column_stack(columns)
