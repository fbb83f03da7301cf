"""Secret detection and redaction tests. All credentials are fake."""

import hashlib
import random
import re
import time

import pytest

from quarterbook.llm import queries
from quarterbook.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import assert_rows, documents, with_edge_case_rows, write_corpus
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def expected_scan_result(doc_id, text):
    findings = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(
        ",".join(span for *_, span in findings).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(order == n for _, order, _ in findings) for n in range(3)),
        digest,
    )


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(16)
    fragments = [
        "Password",
        "api_key",
        "TOKEN=",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["0123456789ab", "MADEUP00", "x", "+", "${x}", "secret:"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    )
    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, documents=rows))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string"
    assert_rows(findings_df, schema, [expected_scan_result(*row) for row in rows])
    for row in findings_df.collect():
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize(
    "text, expected",
    [
        ('DB_PWD = "made!up#1"', [("literal", "made!up#1")]),
        ('{"clientSecret":\t"made up!1"}', [("literal", "made up!1")]),
        ("auth:\n  private_key: m4de-up-value", [("literal", "m4de-up-value")]),
        ("conf['passphrase'] => 'm@de up'", [("literal", "m@de up")]),
        ('signing_key: str = "m4deup!"', [("literal", "m4deup!")]),
        ("accessKey := `m4deup!`", [("literal", "m4deup!")]),
        ('#define ROOT_PASSWORD "m4deup!"', [("literal", "m4deup!")]),
        ("<password>m4deup!</password>", [("literal", "m4deup!")]),
        ("Note: db_pwd = m4deup!", [("literal", "m4deup!")]),
        ("Note: db_pwd=m4deup!", [("literal", "m4deup!")]),
        (
            'a = "m4de"\nb = a + "Up"\npwd = b',
            [("propagated", "m4de"), ("propagated", "Up")],
        ),
        (
            'P=m4deUp\nexport DB_PWD="${P}-2"',
            [("propagated", "m4deUp"), ("literal", "-2")],
        ),
        ('a = "m4deUp1"\na = "m4deUp2"\npwd = a', [("propagated", "m4deUp2")]),
        ('pwd = "m4d"\npwd += "eUp"', [("propagated", "m4d"), ("literal", "eUp")]),
        ("env:\n  - name: DB_PWD\n    value: m4deUp!", [("literal", "m4deUp!")]),
        ('<add key="ClientSecret" value="m4deUp!"/>', [("literal", "m4deUp!")]),
        ('{"name": "api_key", "value": "m4deUp!"}', [("literal", "m4deUp!")]),
        ("<name>db.password</name>\n<value>m4deUp!</value>", [("literal", "m4deUp!")]),
        ('props.setProperty("db.password", "m4deUp!")', [("literal", "m4deUp!")]),
        ("define('DB_PWD', 'm4deUp!');", [("literal", "m4deUp!")]),
        ('k = "m4deUp!"\nconf.put("pwd", k)', [("propagated", "m4deUp!")]),
        ("login --user someone --password m4deUp! --quiet", [("literal", "m4deUp!")]),
        ("login --password --m4deUp; the --password option asks for it", []),
        ("name: greeting\nvalue: m4deUp!", []),
        ("name: password\nand much later, value: m4deUp!", []),
        ('print("password", "m4deUp!")', []),
        ('greeting = "m4deUp!"', []),
        ('password_file = "/etc/m4deUp"', []),
        ('bypass = "m4deUp!"; tokenizer = "m4deUp!"', []),
        (
            'pwd = os.getenv("M4DE_UP"); pwd = "${UNSET_1}"; pwd = "<yours>"; pwd = "******"',
            [],
        ),
        ('if pwd == "m4deUp!": pass', []),
        ("The mountain pass: beautiful in spring.", []),
    ],
)
def test_flags_literals_assigned_or_propagated_to_sensitive_names(text, expected):
    actual = [
        (x.kind, text[x.start : x.end])
        for x in find_secrets(text)
        if x.kind not in PATTERN_KINDS
    ]
    assert actual == expected


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a:",
        'a="',
        "a = a + a\n",
        'pwd += "x1"\n',
        "a: `",
        "<a>",
        " ",
        'a="""x',
        "a:a=",
    ]
    + ["set", 'set("a", ', "--a ", "--", "name: a value: "],
)
def test_scans_adversarial_input_in_linear_time(piece):
    start = time.process_time()
    find_secrets('a = "m4deUp"\n' + piece * 30_000 + "\npwd = a")
    assert time.process_time() - start < 3


def test_redaction_masks_only_secret_values(spark):
    before = (
        f'é token = "{"ab12" * 8}" and AKIA{"MADEUP00" * 2}; k = "m4deUp!"; pwd = k'
    )
    after = 'é token = "[REDACTED]" and [REDACTED]; k = "[REDACTED]"; pwd = k'
    redacted = redact_secrets(documents(spark, with_edge_case_rows([before])))
    assert_same_rows(redacted, documents(spark, with_edge_case_rows([after])))
    assert not find_secrets(after)
