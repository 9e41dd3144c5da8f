"""Which context the grammar reads an insult or threat in."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import toxicity
from strata.llm.words import plain_words, split_words

# Made-up sentences with one known insult, "idiot".
CASES = {
    "what an idiot": (toxicity.INSULT, toxicity.PLAIN),
    "you idiot": (toxicity.INSULT, toxicity.TARGETED),
    "an idiot is what you are": (toxicity.INSULT, toxicity.TARGETED),
    "I will kill you": (toxicity.THREAT, toxicity.TARGETED),
    "You are not a total idiot": (toxicity.INSULT, toxicity.DENIED),
    "not one of us is an idiot": (toxicity.INSULT, toxicity.PLAIN),
    'he said: "you idiot"': (toxicity.INSULT, toxicity.REPORTED),
    "he said so. What an idiot": (toxicity.INSULT, toxicity.PLAIN),
    "die Katze und die Maus und die Kuh": None,
}


@pytest.mark.parametrize("text", CASES)
def test_matches_stand_in_their_context(text):
    insult = split_words(pa.array(["idiot"]), plain_words()).key
    none = np.empty(0, np.uint64), np.empty(0)
    model = SimpleNamespace(stems=none, words=(insult, np.ones(1)), grammar=toxicity.grammar_words(), machine=toxicity.compose())
    found = np.flatnonzero(toxicity._scan(pa.array([text]), model)[0, :8]).tolist()
    expected = CASES[text]
    assert found == ([] if expected is None else [expected[1] + 4 * (expected[0] == toxicity.THREAT)])
