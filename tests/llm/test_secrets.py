"""The automaton against Python's regular expressions, and masking."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cellforge.llm.automaton import compile_patterns
from cellforge.llm.secrets import RULES, mask_secrets, masked, scanner, secret_spans

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"(AKIA)([A-Z0-9]+)")
HEX = re.compile(r"()([0-9a-f]+)")


def by_expression(text: str) -> list[tuple[int, int, int]]:
    rules = ((ASSIGN, 12), (ACCESS, 14), (HEX, 16))
    return sorted(
        ((m.start(), m.end(), k) for k, (rule, least) in enumerate(rules) for m in rule.finditer(text) if len(m[2]) >= least),
        key=lambda s: (s[0], s[2]),
    )


def test_spans_equal_those_of_expressions():
    parts = [
        "token", "secret", "password", "api_key", "APIKEY", "passwd", "secretoken", "AKIA", "ABCDEFGHIJ012",
        "abcdef0123456789", "ab12", " ", ":", "=", "'", '"', "é", "🙂", "\n", "x", "0",
    ]
    rnd = random.Random(7)
    find = scanner(RULES).spans
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        assert [s for s in find(text) if s[2] < 3] == by_expression(text), text


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[^a-y]{2,3}x", r"\d+\.\d{2}", "(ab?){1,}c"])
def test_automaton_accepts_what_the_pattern_matches(pattern):
    auto = compile_patterns([pattern], anywhere=False)
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choice("abcdexz19.") for _ in range(rnd.randint(0, 7)))
        state = auto.start
        for b in text.encode():
            state = auto.step[state + b]
        assert (state >= auto.accepting) == bool(re.fullmatch(pattern, text)), text


def test_a_private_key_is_masked_to_its_end():
    # Invented keys: repeated letters in the usual layout.
    body = "\n".join(["MIIEabcd+/" * 6] * 5 + ["Zz09=="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    find, kinds = scanner(RULES).spans, [r.kind for r in RULES]
    for key in (
        f"{begin}\n{body}\n{end}",
        f"{begin}\n{header}\n{body}\n{end}",
        f"{begin}\n{body}\n{end}".replace("\n", "\\n"),
        f"{begin}\n{body}",
        f"{begin}\r\n{header}\n{body}",
        begin,
    ):
        spans = [s for s in find(f"é {key}\n\n- so it ends. {key}") if kinds[s[2]] == "private_key"]
        assert [b - a for a, b, _ in spans] == [len(key)] * 2, key
        assert masked(f"é {key}\n\n- so it ends.", find, kinds) == "é <private_key>\n\n- so it ends."


def test_odd_rows_and_masking(spark, odd_docs, no_docs):
    rows = odd_docs.select("doc_id", secret_spans(F.col("text")).alias("s")).collect()
    assert {r.doc_id: len(r.s) for r in rows} == dict.fromkeys(range(1, 9), 0)
    assert mask_secrets(no_docs).count() == 0
    # Invented credentials.
    docs = spark.createDataFrame([(1, "é token = abcdefghijkl! gone", "x"), (2, None, "y")], "doc_id int, text string, spans string")
    assert [tuple(r) for r in mask_secrets(docs).collect()] == [(1, "é <assign>! gone", "x"), (2, None, "y")]
