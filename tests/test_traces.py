"""Tests for extracting trace numbers from bank memos. All memos, accounts and numbers are synthetic."""

import re

import pytest

from tallyhouse import banking
from tallyhouse.banking.rulebook import (
    DIRECT_FEED_RULES,
    FULL_RULEBOOK,
    STATEMENT_RULES,
)
from tallyhouse.banking.statement import parse_all_feeds, parse_statement
from tallyhouse.banking.traces import TraceRule
from tallyhouse.sources.tables import read_table
from tests.building import table
from tests.comparing import collect_sorted_rows

# Memo -> expected trace for each rule that matches on its marker alone. A wrong offset would add or drop a digit.
MARKED_MEMOS = {
    "HORIZON DES:TDU ACH PT ID:ACH884101 INDN:LAB": "4101",
    "PAYER RMR*IV*4102*PI*15.00": "4102",
    "WIRE IN 0930 ET TRN:4103 SEQ:88": "4103",
    "TRN*1*PacificSource4104*88": "4104",
    "TRN*1*TRN*1*4105*88": "4105",
    "PAYER TRN*1*4106*88": "4106",
    "PAYER TRN:*884107*88": "4107",
    "PAYER TRN1*84108*88": "4108",
    "PAYER TRN14109*88": "4109",
    "PAYER TRN*4110*88": "4110",
    "PAYER TRN|1|4111|88": "4111",
    "PAYER TRN02 = 84112 88": "4112",
    "PAYER TRN# 4113 88": "4113",
    "PAYER CCD PMT INFO:*1*411400-88": "411400",
    "PAYER CCD PMT INFO:*4115*88": "4115",
    "PAYER DES:ACH ID:4116 INDN:LAB": "4116",
    "PAYER DES:ACCTSPAY ID:4117 INDN:LAB": "4117",
    "PAYER DES:HCCLAIMPMT ID:4118 INDN:LAB": "4118",
    "PAYER PPD PMT INFO:*4119*88": "4119",
    "PAYER DES:TDU ACH PT ID:ACH884120 INDN:LAB": "4120",
    "PAYER DES:INSTAMED ID:4121 INDN:LAB": "4121",
    "PAYER PT ID:PSET884122 INDN:LAB": "4122",
    "PAYER DES:ACHTRANS ID:4123 INDN:LAB": "4123",
    "PAYER DES:MISC PAY ID:4124 INDN:LAB": "4124",
    "PAYER DES:PAYMENT ID:4125 INDN:LAB": "4125",
    "PAYER DES:EDI MISC ID:4126 INDN:LAB": "4126",
    "PAYER DES:REMITS ID:4127 INDN:LAB": "4127",
    "PAYER DES:CLAIMS PAY ID:4128 INDN:LAB": "4128",
    "PAYER DES:PAYMENTS ID:4129 INDN:LAB": "4129",
    "PAYER DES:Claim Pymt ID:4130 INDN:LAB": "4130",
    "PAYER EC95B51 *8884131*88": "4131",
    "PAYER EDI PYMNTS:4132 88": "4132",
    "PAYER PYMT NO = 41 33": "4133",
    "BLUE SHIELD CA CLAIM PAY 84134 88": "4134",
    "BLUE SHIELD CA BlueShield 84135 88": "4135",
    "Blue Shield CA BlueShield 84136 88": "4136",
    "NHPC INC CORP PYMNT 84137 88": "4137",
    "PAYER PL DMS EFT 4138 88": "4138",
    "PAYER 00017556 841 39": "4139",
    "PAYER 00018049 841 40": "4140",
    "PAYER 00042733 841 41": "4141",
    "PAYER PR6EE85CO EFT841 42": "4142",
    "SENTARA 84143 88": "4143",
    "UHCGROUP PAYMENTS 180601-4144 88": "4144",
    "STATE OF MAINE ACCTSPAY 20180601-4145 88": "4145",
    "PAYER ID:219252 84146 88": "4146",
    "PAYER CREDITS 84147 88": "4147",
}

# (bank line, expected trace) for each rule with conditions beyond its marker.
CONDITIONAL_CASES = [
    ({"memo": "WIRE TRN#77# X RFB#"}, "77"),
    ({"memo": "36 TREAS 310 DES: MISC PAY ID:5", "bank_ref": "077"}, "77"),
    ({"memo": "TRN*1*5*", "type_code": "195", "bank_ref": "77"}, "77"),
    (
        {
            "memo": "TRN*1*77*",
            "type_code": "195",
            "bank_ref": "5",
            "posted_at": "2015-09-30",
        },
        "77",
    ),
    ({"memo": "HEALTH CARE AUTH TRN*1*X77*"}, "77"),
    (
        {
            "memo": "Medicaid-HCPF DES:HCCLAIMPMT ID:XXXXX77 TRN*1*TRN*1*5*",
            "posted_at": "2015-07-31",
        },
        "77",
    ),
    ({"memo": "Medicaid-HCPF DES:HCCLAIMPMT ID:XXXXX5 ET TRN:5 TRN*1*TRN*1*77*"}, "77"),
    ({"memo": "00 77", "type_code": "115"}, "77"),
    ({"memo": "BLUE SHIELD CA CCD PMT INFO:*1*7700-5"}, "77"),
    ({"memo": "CCD PMT INFO: 77*5"}, "77"),
    ({"memo": "CCD PMT INFO: 77"}, "77"),
    ({"memo": "InstaMed DES:ABCDEFG ID:000000000000077 MORE"}, "77"),
    ({"memo": "PT ID:PSETX77*5"}, "77"),
    ({"memo": "ch_77"}, "ch_77"),
    ({"memo": "77", "caption": "WF Authorize.net"}, "77"),
    ({"memo": "SHARP HEALTHCAR INFO:7 7-"}, "77"),
    ({"memo": "NATERA", "bank_ref": "77"}, "77"),
    ({"memo": "**77!*"}, "77"),
    ({"feed": "bank", "memo": "X DES:EDI PYMNTS ID:0000000077999"}, "77"),
    (
        {"feed": "bank", "memo": "ST OF CONN TRN*1*0000000775"},
        "1190057121000358000000077",
    ),
    ({"feed": "bank", "memo": "InstaMed ID:0000000000000775"}, "77"),
    ({"feed": "bank", "memo": "WA ST HCA TRN*1*000077!5"}, "77"),
    ({"feed": "bank", "type_code": "191", "bank_ref": "77"}, "77"),
    ({"feed": "bank", "memo": "36  TREAS", "bank_ref": "77"}, "77"),
    ({"feed": "bank", "memo": "SHARP HEALTHCAR INFO:77--"}, "77"),
    ({"feed": "bank", "memo": "APACH ID:00000000775"}, "77"),
    ({"feed": "bank", "memo": "WIRE ASIA GENOMICS", "bank_ref": "77"}, "77"),
    ({"feed": "bank", "memo": "AVALON TRN*1*00000000775"}, "Avalon_77"),
    ({"feed": "bank", "memo": "Harken Health TRN*77*5"}, "77"),
    ({"feed": "bank", "memo": "BEACON INFO:77"}, "77"),
    ({"feed": "lockbox", "memo": "TRN*1*5*", "recon_key": "0077"}, "77"),
]


def make_bank_lines_df(spark, cases: list[dict]):
    rows = [
        {"line_id": n, "feed": "upload", "posted_at": "2018-06-01 12:00"} | case
        for n, case in enumerate(cases)
    ]
    return table(spark, "bank_lines", rows)


def test_every_rule_is_reachable_and_extracts_expected_trace(spark):
    cases = [
        ({"memo": memo}, trace) for memo, trace in MARKED_MEMOS.items()
    ] + CONDITIONAL_CASES
    parsed = parse_all_feeds(
        make_bank_lines_df(spark, [line for line, _ in cases]), FULL_RULEBOOK
    )
    actual = collect_sorted_rows(parsed.select("line_id", "rule_no", "trace"))
    assert [trace for _, _, trace in actual] == [trace for _, trace in cases]
    assert {rule_no for _, rule_no, _ in actual} == set(
        range(1, len(STATEMENT_RULES) + len(DIRECT_FEED_RULES) + 1)
    )


@pytest.mark.parametrize("data", ["sample_dir", "hostile_dir"])
def test_traces_match_python_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines_by_id = {
        row.line_id: row for row in read_table(spark, data_dir, "bank_lines").collect()
    }
    parsed = collect_sorted_rows(
        banking.bank_trace_full_rulebook(spark, data_dir).select(
            "line_id", "rule_no", "trace"
        )
    )
    assert len({line_id for line_id, _, _ in parsed}) == len(parsed) > 0
    for line_id, rule_no, trace in parsed:
        rule = FULL_RULEBOOK[rule_no - 1]
        source = lines_by_id[line_id][rule.source] or ""
        extracted = source[source.index(rule.marker) + len(rule.marker) + rule.skip :][
            : rule.width
        ]
        extracted = re.sub(
            rule.remove or "",
            "",
            extracted.partition(rule.until)[0] if rule.until else extracted,
        )
        assert trace == (
            (rule.prefix + extracted).replace(" ", "").lstrip("0").rstrip("!") or None
        )


def test_classifies_lines_and_excludes_debits_and_card_settlements(spark):
    cases = [
        {"memo": "WT FED 1"},
        {"memo": "WT FED 1", "type_code": "165"},
        {"memo": "Kaiser CO ID:9 X", "hand_tag": "service"},
        {"feed": "lockbox", "account_no": "12", "caption": "Check Refund"},
        {"memo": "x", "type_code": "475"},
        {"memo": "STRIPE TRANSFER"},
        {"caption": "Lockbox Deposit Credit"},
    ]
    parsed = parse_all_feeds(make_bank_lines_df(spark, cases), FULL_RULEBOOK)
    assert collect_sorted_rows(
        parsed.select(
            "line_id", "company_id", "revenue_class", "direction", "has_known_variance"
        )
    ) == [
        (0, "No COID", "non_revenue", "Payment", False),
        (1, "No COID", "revenue", "Payment", False),
        (2, "9", "service", "Payment", True),
        (3, "12", "revenue", "Refund", False),
    ]


def test_custom_rules_replace_defaults_and_apply_in_order(spark):
    lines = make_bank_lines_df(
        spark, [{"memo": "B'=2; A$\\=1;"}, {"memo": "B'=2"}, {"memo": "TRN*1*3*"}]
    )
    parsed = parse_statement(lines, [TraceRule("A$\\=", ";"), TraceRule("B'=", ";")])
    assert collect_sorted_rows(parsed.select("line_id", "trace")) == [
        (0, "1"),
        (1, "2"),
        (2, None),
    ]
