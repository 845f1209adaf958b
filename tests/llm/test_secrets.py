"""The random-string model on names and keys that it has not seen. All strings are made up here."""

import base64
import random
import re
import time

import pytest

from shopfloor.llm import secrets
from shopfloor.llm.common import table

WORDS = ("abstract account address apache archive backup batch bean buffer builder bytes cache catalyst client cluster column config "
         "consumer context controller count customer default driver element entity event executor factory filter handler header index "
         "input invoice item kafka ledger limit listener loader manager memory merge message metrics module name network number object "
         "offset option order output package parser partition payment plan policy pool printer process producer provider proxy query "
         "queue reader record registry report request resource response result retry router scheduler schema server service session "
         "shipment singleton size source spark state status storage stream string summary table task template thread timeout token "
         "tracker transaction user validator value vector version warehouse window worker writer").split()


@pytest.fixture(scope="module")
def ratios(spark, small_dir):
    return secrets.transition_ratios(secrets.labelled_strings(table(spark, small_dir, "documents")))


def reported(strings, ratios):
    return [s for s in strings if secrets.random_ratio(s, ratios) > secrets.LEAST_RATIO]


def test_ordinary_names_are_left_alone(ratios):
    rng, names = random.Random(3), []
    for i in range(100):
        words = rng.sample(WORDS, rng.randint(3, 5))
        names.append(["".join(map(str.capitalize, words)), "_".join(words).upper(), "/".join(words),
                      f"20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{words[0]}-v{i % 9}"][i % 4])
    names += ["MAX_BUFFER_SIZE_IN_BYTES", "2025-01-31-backup-v2", "org/apache/spark/sql/catalyst", "AbstractSingletonProxyFactoryBean"]
    assert len(reported(names, ratios)) <= 2, reported(names, ratios)


def test_random_keys_are_reported(ratios):
    rng = random.Random(4)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    assert len(reported(keys, ratios)) >= 95


def test_long_texts_with_many_secrets_take_seconds():
    text = "".join(f"{i:032x} some-file-name-{i}.txt\n" for i in range(150_000))
    began, known = time.monotonic(), secrets.known_secrets(text)
    others = [m.span() for m in secrets.other_strings(text, known)]
    assert time.monotonic() - began < 20 and len(known) == 150_000
    short = text[:3000]
    found = secrets.known_secrets(short)
    assert [m.span() for m in secrets.other_strings(short, found)] == [
        m.span() for m in re.finditer(secrets.STRING, short) if all(m.end() <= a or b <= m.start() for a, _, b in found)]
    assert len(others) > 100_000
