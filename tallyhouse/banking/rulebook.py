"""Rules for extracting trace numbers from bank memos. Order matters: the first matching rule is applied."""

from dataclasses import replace

from tallyhouse.banking.traces import TraceRule
from tallyhouse.functions.expressions import literal


def _memo_starts_with(prefix: str) -> str:
    return f"startswith(memo, {literal(prefix)})"


def _memo_contains(text: str) -> str:
    return f"contains(memo, {literal(text)})"


def _scope_rules(condition: str, rules: tuple[TraceRule, ...]) -> tuple[TraceRule, ...]:
    return tuple(replace(rule, scope=condition) for rule in rules)


# The standard remittance and payment markers, which cover most senders.
STANDARD_RULES = (
    TraceRule(source="bank_ref", when="type_code = '195'"),
    TraceRule("RMR*IV*", "*"),
    TraceRule("TRN*1*TRN*1*", "*"),
    TraceRule("TRN*1*", "*"),
    TraceRule("TRN|1|", "|"),
    TraceRule("TRN# ", " "),
    TraceRule("ACH ID:", " "),
    TraceRule("PAYMENT ID:", " "),
    TraceRule(),
)

_MEDICAID = "Medicaid-HCPF DES:HCCLAIMPMT ID:"

# Sender-specific markers, terminators and offsets for uploaded statements, which have no reconciliation key.
STATEMENT_RULES = (
    TraceRule("TRN#", "#", when="endswith(memo, 'RFB#')"),
    TraceRule(
        source="bank_ref", when=_memo_starts_with("36 TREAS 310 DES: MISC PAY ID:")
    ),
    TraceRule(
        source="bank_ref", when="type_code = '195' AND deposit_date >= DATE'2015-10-01'"
    ),
    TraceRule("*1*", "*", skip=1, when=_memo_contains("HEALTH CARE AUTH")),
    TraceRule("HORIZON DES:TDU ACH PT ID:", " ", skip=5),
    TraceRule("RMR*IV*", "*"),
    TraceRule(_MEDICAID, " ", skip=5, when="deposit_date < DATE'2015-08-01'"),
    TraceRule("TRN*1*TRN*1*", "*", when=_memo_contains(_MEDICAID)),
    TraceRule("ET TRN:", " "),
    TraceRule("TRN*1*PacificSource", "*"),
    TraceRule("TRN*1*TRN*1*", "*"),
    TraceRule("TRN*1*", "*"),
    TraceRule("TRN:*", "*", skip=2),
    TraceRule(when="type_code = '115'"),
    TraceRule("TRN1*", "*", skip=1),
    TraceRule("TRN1", "*"),
    TraceRule("TRN*", "*"),
    TraceRule("TRN|1|", "|"),
    TraceRule("TRN02 = ", " ", skip=1),
    TraceRule("TRN# ", " "),
    TraceRule(
        "CCD PMT INFO:*1*", "-", remove="0+$", when=_memo_starts_with("BLUE SHIELD CA")
    ),
    TraceRule("CCD PMT INFO:*1*", "-"),
    TraceRule("CCD PMT INFO:*", "*"),
    TraceRule("CCD PMT INFO:", "*", skip=1, when="memo LIKE '%CCD PMT INFO:%*%'"),
    TraceRule("CCD PMT INFO:", skip=1, when="memo NOT LIKE '%CCD PMT INFO:_% %'"),
    TraceRule("ACH ID:", " "),
    TraceRule("ACCTSPAY ID:", " "),
    TraceRule("HCCLAIMPMT ID:", " "),
    TraceRule("PPD PMT INFO:*", "*"),
    TraceRule("TDU ACH PT ID:ACH", " ", skip=2),
    TraceRule("INSTAMED ID:", " "),
    TraceRule(skip=24, width=15, when=_memo_contains("InstaMed DES:")),
    TraceRule("PT ID:PSET", "*", skip=1, when="memo LIKE '%PT ID:PSET_%*%'"),
    TraceRule("PT ID:PSET", " ", skip=2),
    TraceRule("ACHTRANS ID:", " "),
    TraceRule("MISC PAY ID:", " "),
    TraceRule("PAYMENT ID:", " "),
    TraceRule("EDI MISC ID:", " "),
    TraceRule("REMITS ID:", " "),
    TraceRule("CLAIMS PAY ID:", " "),
    TraceRule("PAYMENTS ID:", " "),
    TraceRule("Claim Pymt ID:", " "),
    TraceRule("EC95B51 *", "*", skip=3),
    TraceRule("EDI PYMNTS", " ", skip=1),
    TraceRule("PYMT NO = "),
    TraceRule("BLUE SHIELD CA CLAIM PAY ", " ", skip=1),
    TraceRule("BLUE SHIELD CA BlueShield ", " ", skip=1),
    TraceRule("Blue Shield CA BlueShield ", " ", skip=1),
    TraceRule("NHPC INC CORP PYMNT ", " ", skip=1),
    TraceRule("PL DMS EFT ", " "),
    TraceRule("00017556 ", skip=1),
    TraceRule("00018049 ", skip=1),
    TraceRule("00042733 ", skip=1),
    TraceRule("PR6EE85CO EFT", skip=1),
    TraceRule("SENTARA ", " ", skip=1),
    TraceRule("UHCGROUP PAYMENTS ", " ", skip=7),
    TraceRule("STATE OF MAINE ACCTSPAY ", " ", skip=9),
    TraceRule("ID:219252 ", " ", skip=1),
    TraceRule("CREDITS ", " ", skip=1),
    TraceRule(when=_memo_starts_with("ch_")),
    TraceRule(when="caption = 'WF Authorize.net'"),
    TraceRule("INFO:", remove="[- ]+$", when=_memo_starts_with("SHARP HEALTHCAR")),
    TraceRule(source="bank_ref", when=_memo_starts_with("NATERA")),
    TraceRule(remove=r"^\*+|\*+$"),
)

# Overrides for senders whose reconciliation key is wrong or incomplete in the lockbox and direct feeds.
DIRECT_FEED_RULES = (
    TraceRule("DES:EDI PYMNTS ID:", width=10),
    TraceRule(
        "TRN*1*",
        width=9,
        prefix="1190057121000358",
        when=_memo_starts_with("ST OF CONN"),
    ),
    TraceRule("ID:", width=15, when="memo RLIKE '(?i)^INSTAMED'"),
    TraceRule("TRN*1*", width=7, when=_memo_starts_with("WA ST HCA")),
    TraceRule(source="bank_ref", when="type_code = '191'"),
    TraceRule(source="bank_ref", when="startswith(replace(memo, ' ', ''), '36TREAS')"),
    TraceRule("INFO:", remove="[- ]+$", when=_memo_starts_with("SHARP HEALTHCAR")),
    TraceRule("APACH ID", skip=1, width=10),
    TraceRule(source="bank_ref", when=_memo_contains("ASIA GENOMICS")),
    TraceRule(
        "TRN*1*",
        width=10,
        remove="^0+",
        prefix="Avalon_",
        when=_memo_starts_with("AVALON"),
    ),
    TraceRule("TRN*", "*", when=_memo_starts_with("Harken Health")),
    TraceRule("INFO:", when=_memo_starts_with("BEACON")),
    TraceRule(source="recon_key"),
)

FULL_RULEBOOK = _scope_rules("feed = 'upload'", STATEMENT_RULES) + _scope_rules(
    "feed != 'upload'", DIRECT_FEED_RULES
)

# Senders whose deposit amounts are known to differ from their remittances.
KNOWN_VARIANCE_SENDERS = ("Kaiser", "NATERA", "ENZO")

# Memo phrases that classify a line without a type code as non-revenue.
NON_REVENUE_PHRASES = ("WT FED", "CLIENT ANALYSIS SRVC CHRG", "BILL PAYMENT RETURN")

# Memo patterns of card settlements, which are reconciled through the processor's own feed.
CARD_SETTLEMENTS = ("STRIPE%", "%BANKCARD%", "%AMERICAN EXPRESS SETTLEMENT%")
