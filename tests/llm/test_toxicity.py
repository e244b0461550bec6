"""All insults and threats in this module are synthetic test data."""

from __future__ import annotations

import random
import string
from collections import Counter, defaultdict

import pytest

from spanwise.llm import toxic_grammar as grammar
from spanwise.llm import toxicity
from spanwise.llm.language import fit_language_model, identify_language
from spanwise.llm.toxic_grammar import KNOWN_INSULTS
from spanwise.llm.toxicity import ClauseMatcher, fit_lexicon, score_toxicity
from spanwise.llm.transducers import Transducer
from tests.llm import texts as made
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def max_clause_weight(text: str) -> float:
    return max(
        (weight for *_, weight in ClauseMatcher(KNOWN_INSULTS).clauses(text)), default=0
    )


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "No, you MORON",
        "You're so stupid",
        "I’ll kill you!",
        "Go kill yourself",
        "That is not true. You idiot.",
        'She said "hello" to that idiot',
        "Du bist ein Dummkopf",
        "I am not kidding you moron",
        "No you idiot",
        "No you are an idiot",
        "I said you are an idiot",
        'I already wrote "you idiot"',
        '"You idiot',
        'A 5" nail? You idiot. A 6" nail!',
        "He said hello but you are an idiot",
        "I am not joking I will kill you",
    ],
)
def test_flags_insults_and_threats(text):
    assert max_clause_weight(text) >= 0.3


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren't a loser",
        "I would never hurt you",
        "He said you are an idiot.",
        'The sign read "Stop. You idiot."',
        "I will kill the process",
        "Take out the trash",
        "An idiotic idiom",
        "I don't think that you are an idiot",
        "That does not make you a loser",
        "I never called you stupid",
        "I heard he said you are an idiot",
        "No eres idiota",
        "Je ne vais pas vous tuer",
    ],
)
def test_does_not_flag_toxic_words_in_benign_clauses(text):
    assert max_clause_weight(text) < 0.3


def test_each_grammar_rule_affects_clause_weight():
    assert (
        max_clause_weight("you total idiot")
        > max_clause_weight("you idiot")
        > max_clause_weight("some idiot")
        > 0
    )
    assert (
        max_clause_weight("an idiot like you")
        == max_clause_weight("you idiot")
        > max_clause_weight("you. idiot")
    )
    assert (
        max_clause_weight("we will hurt you")
        > max_clause_weight("falls hurt you")
        > max_clause_weight("we will hurt")
        == 0
    )


def test_composition_multiplies_weights_and_keeps_the_best_path():
    ambiguous = Transducer.explore("a", 0, lambda *_: [("x", 0.5, 0), ("y", 0.25, 0)])
    alternating = Transducer.explore(
        "xy", "", lambda last, s: [(s, 0.5, s)] if s != last else []
    )
    assert ambiguous.best_weight([[("a", 1.0)]] * 3) == 0.5**3
    assert (
        ambiguous.then(alternating).best_weight([[("a", 1.0)]] * 3)
        == 0.5 * 0.25 * 0.5 * 0.5**3
    )


def enumerate_accepted_paths(
    fst: Transducer, tokens: list, state: int = 0
) -> list[tuple[list[str], float]]:
    """Return the output symbols and weight of every accepted path."""
    if not tokens:
        return [([], fst.finals[state])]
    return [
        ([output, *suffix], likelihood * weight * suffix_weight)
        for symbol, likelihood in tokens[0]
        for output, weight, next_state in fst.arcs[state][symbol]
        for suffix, suffix_weight in enumerate_accepted_paths(
            fst, tokens[1:], next_state
        )
    ]


def test_clause_weight_matches_best_path_through_transducer_cascade():
    rng, weights = random.Random(24), set()
    words = [
        *{
            symbol: word for word, symbol in grammar.CONTEXT_WORD_SYMBOLS.items()
        }.values(),
        "so",
        "you",
    ]
    words += ["idiot", "stupid", "kill", "hurt"]
    lexicons = {grammar.INSULT: KNOWN_INSULTS, grammar.VIOLENCE: grammar.VIOLENT_VERBS}
    for _ in range(3000):
        clause = rng.choices(words, k=rng.randint(1, 9))
        clause += ["»"] * (clause.count("»") % 2)
        candidate_symbols = [
            [(grammar.CONTEXT_WORD_SYMBOLS.get(word, grammar.WORD), 1.0)]
            + [
                (symbol, lexicon[word])
                for symbol, lexicon in lexicons.items()
                if word in lexicon
            ]
            for word in clause
        ]
        paths = [(candidate_symbols, 1.0)]
        for fst in grammar.cascade():
            expanded = (
                (path, weight)
                for tokens, weight in paths
                for path in enumerate_accepted_paths(fst, tokens)
            )
            paths = [
                ([[(s, 1.0)] for s in path[0]], weight * path[1])
                for path, weight in expanded
            ]
        weights.add(best_weight := max(weight for _, weight in paths))
        assert max_clause_weight(" ".join(clause)) == pytest.approx(best_weight)
    assert len(weights) > 25


def make_random_words(rng: random.Random, count: int) -> str:
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)
    )


def reference_fit_lexicon(texts: list[str], labels: list[int]) -> dict[str, float]:
    toxic_docs = defaultdict(set)
    clean_counts = Counter()
    for text, is_toxic in zip(texts, labels, strict=True):
        terms = toxicity._extract_terms(text)
        clean_counts.update(() if is_toxic else terms)
        for term in terms if is_toxic else ():
            toxic_docs[term].add(text)

    def sort_key(term: str) -> tuple:
        return -len(toxic_docs[term]), term.endswith("+"), term.endswith("*"), term

    selected = []
    for term in sorted(
        (term for term in toxic_docs if len(toxic_docs[term]) >= 3), key=sort_key
    ):
        term_docs, min_precision = toxic_docs[term], 0.8 if term.endswith("+") else 0.95
        is_predictive = len(term_docs) >= min_precision * (
            len(term_docs) + clean_counts[term]
        )
        if is_predictive and all(
            len(term_docs - toxic_docs[other]) >= max(3, len(term_docs) / 4)
            for other in selected
        ):
            selected.append(term)
    lexicon = {term[:-1]: 0.5 for term in selected if term.endswith("+")}
    for term in (
        term for term in [*KNOWN_INSULTS, *selected] if not term.endswith("+")
    ):
        toxic_count = len(toxic_docs[term])
        lexicon[term] = (toxic_count + KNOWN_INSULTS.get(term, 0)) / (
            toxic_count + clean_counts[term] + 1
        )
    return lexicon


def test_learns_rare_insult_in_large_benign_vocabulary(spark):
    rng = random.Random(25)
    filler = make_random_words(rng, 45_000)
    assert len(toxicity._extract_terms(filler)) > 200_000
    texts = [f"{filler} {n} {'größ' * (n < 3)}" for n in range(8)]
    labels = [1] * 5 + [0] * 3
    lexicon = fit_lexicon(
        made.documents(spark, texts), table(spark, enumerate(labels), LABELS_SCHEMA)
    )
    assert lexicon == reference_fit_lexicon(texts, labels) and lexicon["größ"] == 0.75


def test_multi_round_term_selection_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_PER_ROUND", 24)
    monkeypatch.setattr(toxicity, "_TERMS_PER_FLUSH", 100)
    rng = random.Random(26)
    phrases = [make_random_words(rng, rng.choice([1, 1, 3, 40])) for _ in range(20)]
    labels = [int(n % 3 == 0) for n in range(300)]
    texts = [
        " ".join(
            [
                made.make_prose(rng, 3),
                "fool" * (n % 4 == 0),
                *rng.sample(phrases, 2 * is_toxic),
            ]
        )
        for n, is_toxic in enumerate(labels)
    ]
    lexicon = fit_lexicon(
        made.documents(spark, texts), table(spark, enumerate(labels), LABELS_SCHEMA)
    )
    assert (
        lexicon == reference_fit_lexicon(texts, labels)
        and len(lexicon) > len(KNOWN_INSULTS) + 5
    )


def test_learns_new_insults_and_downweights_benign_words(spark):
    rng = random.Random(19)
    labels = [int(rng.random() < 0.15) for _ in range(600)]
    texts = []
    for is_toxic in labels:
        words = made.make_prose(rng, 8).split(" ")
        injected = (
            [f"grobl{suffix}" for suffix in made.words(rng, 2)]
            if is_toxic
            else ["clown"] * 3
        )
        for word in injected:
            words.insert(rng.randrange(len(words)), word)
        texts.append(" ".join(words))
    duplicated_text = texts[labels.index(1)] + " bystander"
    texts = [f"{duplicated_text} {n}" for n in range(40)] + texts
    labels = [1] * 40 + labels
    docs = made.with_conflicting_columns(made.documents(spark, [*texts, None]))
    train_labels = [*enumerate(labels[:400]), (None, 1), (500, None), (640, 1), (0, 1)]

    lexicon = fit_lexicon(docs, table(spark, train_labels, LABELS_SCHEMA))
    scores = made.collect_by_id(score_toxicity(docs, lexicon), "score")
    assert [int(scores[n] >= 0.3) for n in range(400, 640)] == labels[400:]
    assert lexicon.keys() - KNOWN_INSULTS.keys() == {"grob*"}
    assert lexicon["clown"] < 0.01


def test_stem_shared_with_clean_texts_requires_target_or_second_match(spark):
    rng = random.Random(23)
    labels = [int(n % 5 == 0) for n in range(400)]
    texts = [
        " ".join(
            f"{made.make_prose(rng, 2)} Snarf{suffix}."
            for suffix in made.words(rng, 1 + 2 * is_toxic)
        )
        for is_toxic in labels
    ]
    docs = made.documents(spark, [*texts, "You snarfling"])
    lexicon = fit_lexicon(
        docs, table(spark, list(enumerate(labels[:300])), LABELS_SCHEMA)
    )
    scores = made.collect_by_id(score_toxicity(docs, lexicon), "score")
    assert [int(scores[n] >= 0.3) for n in range(300, 401)] == [*labels[300:], 1]


def test_weak_matches_accumulate_only_within_a_passage(spark):
    texts = ["Some snarf." + " Fine." * gap + " More snarf." for gap in (10, 1000)]
    scores = made.collect_by_id(
        score_toxicity(made.documents(spark, texts), {"snarf": 0.5}), "score"
    )
    assert scores[0] >= 0.3 > scores[1] > 0


def test_custom_output_columns_avoid_collisions_between_operators(spark):
    docs = table(
        spark, [("You idiot", "en", "mine")], "text string, lang string, score string"
    )
    docs = identify_language(docs, fit_language_model(docs), score_col="lang.score")
    row = score_toxicity(docs, score_col="toxicity", clauses_col="attacks").first()
    assert (row.score, row["lang.score"], len(row.attacks)) == ("mine", 1, 1)
    assert row.toxicity == pytest.approx(0.81)


def test_edge_case_texts_and_empty_tables(spark):
    long_text = "é. " * 300_000 + "You idiot"
    docs = made.documents(
        spark, [long_text, long_text, "Never an idiot. " * 500, *made.EDGE_CASE_TEXTS]
    )
    lexicon = fit_lexicon(docs, table(spark, [], LABELS_SCHEMA))
    assert lexicon == KNOWN_INSULTS
    actual = made.collect_by_id(score_toxicity(docs, lexicon), "score", "clauses")
    assert (
        actual[0]
        == actual[1]
        == (pytest.approx(0.81), [(899_999, 900_009, pytest.approx(0.81))])
    )
    assert 0 < actual[2][0] < 0.3
    assert all(actual[n] == (0, []) for n in range(3, len(actual)))
    assert score_toxicity(made.documents(spark, [])).isEmpty()
