"""Tests for secret detection and redaction. All credentials in this module are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest

from flightstate.llm import crf, queries, secret_scan
from flightstate.llm.secret_examples import generate_synthetic_examples
from flightstate.llm.tokens import Tokens
from tests.llm.support import documents, prose, run_sql, with_conflicting_columns
from tests.support import collect_column, collect_records

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE1" * 2
GITHUB_TOKEN = "ghp_" + "aB3dE5gH7jK9" * 3


@pytest.fixture(scope="module")
def tagger():
    return secret_scan.train_tagger()


def reference_secret_spans(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (
            start := match.start(0 if whole_matches else group),
            rule_index,
            f"{kind}:{start}:{match.end(group)}",
        )
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_tokens_are_words_and_single_symbols():
    texts = ["Größe=12, größe", "", " \n", "a_b 😀"]
    tokens = Tokens.of(texts)
    joined = "\n".join(["", *texts])
    assert [
        joined[start:end] for start, end in zip(tokens.start, tokens.end)
    ] == "Größe = 12 , größe a _ b 😀".split()
    assert tokens.bounds.tolist() == [0, 5, 5, 5, 9]
    assert len(set(tokens.hashes)) == 8 and tokens.hashes[0] == tokens.hashes[4]


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = crf.FORBIDDEN_SCORE
    bounds = np.cumsum([0, *rng.integers(6, size=60)])
    model = crf.Crf(rng.normal([4, 0, 0], 8, (bounds[-1], 3)), transitions)

    def find_best_path(start, end):
        def score_path(path):
            transition_score = sum(
                transitions[pair]
                for pair in pairwise([crf.OUTSIDE, *path, crf.OUTSIDE])
            )
            return transition_score + sum(
                model.weights[start + step, tag] for step, tag in enumerate(path)
            )

        return max(product(crf.TAGS, repeat=end - start), key=score_path)

    expected = [
        tag for start, end in pairwise(bounds) for tag in find_best_path(start, end)
    ]
    assert model.decode(np.arange(bounds[-1])[None], bounds).tolist() == expected


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(1000, seed=99)
    predictions = secret_scan.predict_spans(
        [example.text for example in examples], tagger
    )
    true_positives = sum(
        len({span[1:] for span in spans} & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives > 0.97 * sum(map(len, predictions))
    assert true_positives > 0.97 * sum(len(example.spans) for example in examples)


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        (f"Log in with {GITHUB_TOKEN}, then wait.", [GITHUB_TOKEN]),
        ("Authorization: Bearer q8ZrT2mXv91LpW4s", ["q8ZrT2mXv91LpW4s"]),
        ("url: postgres://ann:Zx81kqPw3@db.example/shop", ["Zx81kqPw3"]),
        ("The password is stored safely, and the secret of the token is trust.", []),
        (
            "Write to ann.34@mail7.example.com or +1 (555) 555-0100 about 192.0.2.17, iPhone15 and x86_64.",
            [],
        ),
        ('token = "[SECRET]"', []),
    ],
)
def test_tagger_detects_secrets_missed_by_regexes(tagger, text, secrets):
    assert [
        (kind, text[start:end])
        for kind, start, end in secret_scan.scan_texts([text], tagger)[0]
    ] == [("crf", secret) for secret in secrets]


def test_secrets_are_not_lost_or_split_at_window_boundaries(tagger, monkeypatch):
    text = " ".join(f"{prose(n % 9 + 3, n)} {GITHUB_TOKEN}" for n in range(200))
    monkeypatch.setattr(secret_scan, "WINDOW_CHARS", 333)
    monkeypatch.setattr(secret_scan, "MARGIN_CHARS", 150)
    (spans,) = secret_scan.predict_spans([text], tagger)
    assert [span[1:] for span in spans] == [
        match.span() for match in re.finditer(GITHUB_TOKEN, text)
    ]


def test_sample_report_matches_reference_regexes(spark, data_dir):
    texts = [
        row["text"]
        for row in collect_records(run_sql("FROM documents", data_dir), "doc_id")
    ]
    for row, text in zip(
        collect_records(queries.secret_report(spark, data_dir), "doc_id"),
        texts,
        strict=True,
    ):
        expected_spans = ",".join(reference_secret_spans(text, whole_matches=True))
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    expected = {
        f"😀 ToKeN' : '{HEX_SECRET}'": (1, 0, 1, "assign:2:44,hex:12:44"),
        f"{HEX_SECRET} api_key={AWS_ACCESS_KEY}": (
            1,
            1,
            1,
            "hex:0:32,assign:33:61,access:41:61",
        ),
        "passwd=abcde passwd=abcdef": (1, 0, 0, "assign:13:26"),
        None: (0, 0, 0, ""),
    }
    documents(spark, enumerate(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_records(queries.secret_report(spark, str(tmp_path)), "doc_id")
    for row, (*expected_counts, expected_spans) in zip(
        report, expected.values(), strict=True
    ):
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == expected_counts
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row["spans"].split(",") if not span.startswith("crf")
            )
            == expected_spans
        )


def test_scans_full_text_of_edge_case_rows(spark, tagger):
    texts = [
        None,
        "",
        f"😀 ToKeN' : '{HEX_SECRET}",
        "token=token: abcdefgh",
        "ſecret=abcdefgh",
        HEX_SECRET[:23],
    ]
    texts += [
        f"{prose(200_000)} passwd=abcdef",
        *[f"apikey={AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}"] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "secrets"
    )
    scanned_rows = collect_records(secret_scan.find_secrets(docs_df, tagger))
    assert len(scanned_rows) == len(texts)
    for row in scanned_rows:
        regex_spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in row["secrets"]
            if span["kind"] != "crf"
        ]
        assert regex_spans == reference_secret_spans(row["text"])


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, tagger):
    docs_df = documents(
        spark,
        enumerate(
            [f'é token = "{HEX_SECRET}" and {GITHUB_TOKEN}', None, "Nothing here."]
        ),
    )
    redacted_df = secret_scan.redact_secrets(docs_df, tagger)
    assert collect_column(redacted_df, "text", "doc_id") == [
        'é token = "[SECRET]" and [SECRET]',
        "",
        "Nothing here.",
    ]
    assert (
        collect_column(secret_scan.find_secrets(redacted_df, tagger), "secrets")
        == [[]] * 3
    )
