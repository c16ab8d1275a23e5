"""Random source tables that satisfy only the constraints guaranteed by the data model.

Values are sampled from small pools of business-rule boundary values, so keys collide, nulls are frequent and
every threshold is exercised from both sides. All data, including the email addresses and the malformed JSON,
is synthetic.
"""

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

PRODUCTS = ("carrier", "carrier", "carrier", "prenatal", "cancer", "exome", "Carrier")
CLAIM_STATUSES = (
    *("paid",) * 9,
    *("chose_cash", "max_oop") * 3,
    "submitted",
    "chose_consignment",
    "canceled",
    "on_hold",
    "denied",
    "retraction",
    "more_info",
    "unmatched_payer",
    "PAID",
    "",
)
REVENUE_TYPES = (
    "inn_payer",
    "inn_patient",
    "inn_cash",
    "inn_flux",
    "oon_payer",
    "oon_patient",
    "oon_cash",
    "oon_flux",
    "consignment",
    "consignment_comp",
    "self_pay",
    "payer_trueup",
    "patient_trueup",
    "adjustment",
    "INN_x",
    "innx",
)
PRICES = (
    0,
    -10,
    99.99,
    100,
    100.01,
    324,
    348.99,
    349,
    349.5,
    350,
    374,
    500,
    750,
    1000,
    1000.01,
    1500.01,
)
CASH = (100, 100, 100, 104.99, 105, 95.01, 95, 50, 200, 0, -100)
NUMBERS = (
    "1234",
    "001234",
    "12 34",
    "77-1234",
    "0077-00001234",
    "77-1234-5",
    "-1234",
    "12345678",
    "9912345678",
    "1234567899",
    "1234567890123456",
    "12345678901234567",
    "ab1234",
    "AB1234",
    "555",
    "9-555",
    "ch_1",
    "ch_2",
    "",
    "000",
)
MEMOS = (
    "X RMR*IV*0 12* TRN*1*9*",
    "TRN*1*TRN*1*0042*7",
    "CO ID: TRN*1**",
    "TRN|1|77!!|0 CO ID:55",
    "TRN# 5\t6 7",
    "ACH ID:000",
    "DES:PAYMENT ID:é1\n2",
    'a, "quoted"\r\nline\\',
    "  padded  ",
    "",
    "\\N",
    "#x",
    "\r",
    '""',
    "😀",
    "TRSF TO 1",
    "BANKCARD",
    "trn*1*5*",
)
PRIZES = (
    '{"AMOUNT": "25"}',
    '{"AMOUNT": 12.5}',
    '{"AMOUNT": 123456789012.25}',
    '{"AMOUNT": "007.50"}',
    '{"AMOUNT": ""}',
    '{"AMOUNT": "1.234"}',
    '{"AMOUNT": -5}',
    '{"amount": 5}',
    '{"A": {"AMOUNT": 3}}',
    '{"AMOUNT": "5"',
    '[{"AMOUNT": 5}]',
    '{"AMOUNT": 5} x',
    "{'AMOUNT': 5}",
    '{"AMOUNT": "5\\n"}',
    '{"AMOUNT": "1234567890123"}',
    '{"AMOUNT": [5]}',
    "",
    '{"AMOUNT": true}',
    '{"AMOUNT": null}',
    ' {"AMOUNT": "\\u0039"} ',
    '{"AMOUNT": " 5"}',
    '{"AMOUNT": "٥"}',
)
LOGGED_VALUES = (
    "10",
    "-3.5",
    "0.25",
    "1234567890123456.99",
    "12345678901234567",
    "1e3",
    "5.",
    " 5",
    "5\n",
    "12,500",
    "",
    "2018-11-30",
    "2019-01-31",
    "2019-02-01",
    "2019-02-30",
    "2019-2-3",
    "2019-02-03 ",
    "Qualify",
    "Closed Won",
)
GAMING_DAYS = (
    "2013-09-01",
    "2017-12-31",
    "2018-03-11",
    "2018-11-04",
    "2018-12-31",
    "2019-01-31",
    "2019-02-03",
    "2019-02-22",
    "2019-02-28",
    "2019-03-10",
    "2019-03-31",
    "2019-04-07",
    "2019-04-15",
)
BANKING_DAYS = (
    "2015-12-31",
    "2016-01-01",
    "2016-12-31",
    "2017-12-31",
    *("2018-01-30", "2018-03-01") * 2,
    "2018-09-30",
)
BILLING_DAYS = (
    "2018-12-01",
    "2019-02-14",
    "2019-02-28",
    "2019-03-01",
    "2019-03-15",
    "2019-03-30",
    "2019-03-31",
)


class RandomSampler(Random):
    """Random number generator with helpers for sampling from small value pools."""

    def maybe(self, *values, nulls: float = 0.1):
        """Return a random choice from ``values``, or None with probability ``nulls``."""
        return None if self.random() < nulls else self.choice(values)

    def some(self, factory: Callable[[], object]) -> list | None:
        """Generate a short list that may be null, be empty or contain nulls."""
        return self.maybe(
            [self.maybe(factory(), nulls=0.05) for _ in range(self.randrange(4))]
        )

    def moment(self, days: tuple[str, ...]) -> datetime:
        """Return a timestamp on or near one of ``days``, often at a midnight boundary in some time zone."""
        hours = self.choice((0, 2.5, 4, 5, 6, 7, 8, 12, 24, 29, 32))
        return datetime.fromisoformat(self.choice(days)) + timedelta(
            hours=hours, microseconds=self.choice((0, 0, -1))
        )

    def day(self, days: tuple[str, ...]) -> date:
        """Return a date on or adjacent to one of ``days``."""
        return self.moment(days).date()

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some of them duplicated."""
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = RandomSampler(seed)
    orders = [_random_lab_order(rng, index) for index in range(900)]
    return {
        "lab_orders": orders,
        "payments": [
            _random_payment(rng, index, rng.choice(orders)) for index in range(900)
        ],
        "remittances": [
            _random_remittance(rng, index, rng.choice(orders)) for index in range(700)
        ],
        "bank_lines": rng.with_copies(
            [_random_bank_line(rng, index) for index in range(600)]
        ),
        "reference_sheets": rng.with_copies(_random_sheets(rng) + _random_catalog(rng)),
        "players": [_random_player(rng, index) for index in range(24)],
        "wagers": rng.with_copies([_random_wager(rng, index) for index in range(900)]),
        "player_events": rng.with_copies(
            [_random_entry(rng, index) for index in range(900)]
        ),
        "opportunities": [_random_opportunity(rng, index) for index in range(40)],
        "opportunity_changes": rng.with_copies(
            [_random_change(rng, index) for index in range(700)]
        ),
        "subscriptions": [_random_subscription(rng, index) for index in range(700)],
        "erp_lines": [_random_erp_line(rng, index) for index in range(600)],
        **_random_order_tables(rng),
    }


def _sample_months() -> tuple[str, ...]:
    return tuple(
        f"{2017 + index // 12}-{index % 12 + 1:02d}-01"
        for index in (*range(6, 15), 19, 20, 24, 26, 27)
    )


def _random_reference_number(rng: RandomSampler) -> str | None:
    return rng.maybe(rng.choice(NUMBERS).replace("3", rng.choice("3456789")))


def _random_lab_order(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    completed_at = rng.moment(_sample_months())
    price = rng.maybe(*PRICES)
    return dict(
        order_id=index,
        barcode=maybe("b", ""),
        product=maybe(*PRODUCTS),
        panel=maybe("p", "p", "P", "É", "é"),
        bill_type=maybe(*("in",) * 7, "cc", "cnsmt", "cnsmt", "IN"),
        is_internal=maybe(False, False, True),
        order_status=rng.choice(("completed", "completed", "in_progress", "canceled")),
        clinic_id=maybe(*range(8)),
        created_at=completed_at + timedelta(rng.choice((-9, -1, 0, 20))),
        completed_at=maybe(completed_at),
        payer_id=maybe(1, 1, 1, 2, 3, 9),
        plan_type=maybe("PPO", "PPO", "ppo", ""),
        plan_name=maybe("A", "A", "A ", ""),
        claim_status=maybe(*CLAIM_STATUSES),
        service_date=maybe(completed_at.date()),
        total_charges=maybe(*PRICES),
        patient_share=maybe(price, price, 1),
        invoice_id=maybe(index, index // 9),
        item_amount=price,
        invoiced_at=maybe(
            completed_at,
            completed_at + timedelta(2),
            datetime(2019, 4, 15) - timedelta(rng.randrange(28, 123)),
        ),
        estimates=rng.some(
            lambda: dict(
                is_current=maybe(True, False),
                allowed=maybe(*PRICES),
                out_of_pocket=maybe(*PRICES),
            )
        ),
        booked=rng.some(
            lambda: dict(
                revenue_type=maybe(*REVENUE_TYPES),
                rec_date=maybe(completed_at.date(), rng.day(_sample_months())),
                revenue=maybe(*PRICES),
            )
        ),
        vendor_bills=rng.some(
            lambda: dict(
                bill_number=maybe("v1", "v2", ""),
                billed_on=maybe(rng.day(_sample_months())),
            )
        ),
    )


def _random_payment(rng: RandomSampler, index: int, order: dict) -> dict:
    lag = timedelta(
        rng.choice((-1, 0, 10, 11, 30, 31, 60, 61, 90, 120, 121, 210, 211, 301, 365)),
        rng.choice((0, -1)),
    )
    is_banked = index % 3 == 0
    paid_at = (
        rng.moment(BANKING_DAYS)
        if is_banked
        else (order["invoiced_at"] or order["created_at"]) + lag
    )
    reason = rng.maybe(
        "COMP_HONOR",
        "COMP_OPR",
        "COMP_CANCEL",
        "COMPxCANC",
        "CANCELED REF",
        "ch_1 TANDEM",
        " TANDEM",
    )
    return dict(
        payment_id=index << rng.choice((0, 22, 44)),
        invoice_id=order["invoice_id"],
        amount=rng.choice(CASH),
        pay_method=rng.choice(
            (
                "cc",
                "cc",
                "chck",
                "chck",
                "et",
                "ref",
                "comp",
                "comp",
                "transfer",
                "void",
            )
        ),
        transaction_id=_random_reference_number(rng) if is_banked else reason,
        voided_by_payment_id=rng.maybe(1, nulls=0.85),
        paid_at=paid_at,
        loaded_at=paid_at + timedelta(rng.choice((0, 1, 4, 5, 430))),
    )


def _random_remittance(rng: RandomSampler, index: int, order: dict) -> dict:
    maybe, is_banked = rng.maybe, index % 2 == 0
    response_date = (
        order["created_at"] + timedelta(rng.choice((0, 15, 16, 45, 61, 93, 180, 366)))
    ).date()
    return dict(
        remittance_id=index,
        batch_id=rng.randrange(400),
        payer_id=maybe(1, 2),
        trace_number=_random_reference_number(rng),
        pay_method=maybe("ach", "chk", "non"),
        date_paid=maybe(rng.day(BANKING_DAYS) if is_banked else response_date),
        duplicate_of_batch_id=maybe(rng.randrange(400), nulls=0.7),
        recorded_at=rng.moment(("2018-06-30", "2018-09-30")),
        order_id=maybe(order["order_id"], order["order_id"], -1),
        paid=maybe(*CASH),
        adjustment=maybe(0, 5, -5, nulls=0.6),
    )


def _random_bank_line(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    feed = rng.choice((*("upload", "lockbox", "bank", "bank", "gateway") * 4, "other"))
    card_codes = ("charge", "refund", "adjustment", "transfer")
    bank_codes = (*("165",) * 4, "115", "195", "275", "475")
    type_codes = (*card_codes, "165") if feed == "gateway" else (*bank_codes, "charge")
    posted_at = rng.moment(BANKING_DAYS) + timedelta(rng.choice((0, 0, 0, 4, 7)))
    return dict(
        line_id=index << rng.choice((0, 22, 44)),
        feed=feed,
        posted_at=posted_at,
        type_code=maybe(*type_codes),
        account_no=maybe("2", "77", "0077", "0", ""),
        amount=maybe(*CASH),
        fee=maybe(0, 1, 2.5),
        recon_key=(
            maybe("ch_1", "ch_2", "")
            if feed == "gateway"
            else _random_reference_number(rng)
        ),
        bank_ref=maybe(_random_reference_number(rng), nulls=0.7),
        caption=maybe("Check Refund", "refund", "Credit"),
        memo=maybe(*MEMOS),
        transfer_id=maybe(1, 2, 3) if feed == "gateway" else maybe(1, 2, nulls=0.9),
        check_numbers=maybe(rng.some(lambda: _random_reference_number(rng)), nulls=0.4),
        related_count=maybe(0, 1, 3, -1),
        postings=rng.some(
            lambda: dict(
                ledger=maybe(1, 2, 3, 4),
                entry_type=maybe("Reconciliation", "Automatic", "Manual"),
                amount=maybe(*CASH),
            )
        ),
        manual_batch_id=maybe(rng.randrange(400), nulls=0.7),
        hand_tag=maybe("service", "", nulls=0.7),
        loaded_at=posted_at + timedelta(rng.choice((0, 3, 400, 430))),
    )


def _random_sheets(rng: RandomSampler) -> list[dict]:
    maybe = rng.maybe

    def random_date_range() -> dict:
        return dict(
            start_date=maybe(rng.day(_sample_months()[:6])),
            end_date=maybe(rng.day(_sample_months()), nulls=0.4),
        )

    def random_material() -> dict:
        return dict(
            usage_per_batch=maybe(0.5, 2.0),
            batch_size=maybe(96, 4),
            controls=maybe(4),
            yield_rate=maybe(0.9),
        )

    mondays = [
        day - timedelta(day.weekday())
        for day in map(date.fromisoformat, _sample_months())
    ]
    reps = ("ada", "bo", "cy")
    sheet_specs = {
        "contract": (
            16,
            lambda: dict(
                payer_id=maybe(1, 1, 2), product=maybe(*PRODUCTS), **random_date_range()
            ),
        ),
        "accrued_clinic": (
            14,
            lambda: dict(clinic_id=maybe(*range(8)), **random_date_range()),
        ),
        "delinquent_clinic": (
            3,
            lambda: dict(clinic_id=maybe(*range(8)), **random_date_range()),
        ),
        "test_clinic": (3, lambda: dict(clinic_id=maybe(7, nulls=0.4))),
        "sponsored_clinic": (5, lambda: dict(clinic_id=maybe(0, 1, 2))),
        "business_day": (9, lambda: dict(start_date=maybe(rng.day(BANKING_DAYS)))),
        "forecast": (
            40,
            lambda: dict(
                product=maybe(*PRODUCTS),
                start_date=maybe(*mondays),
                amount=maybe(0, 7, 12.5),
            ),
        ),
        "territory": (12, lambda: dict(clinic_id=maybe(*range(8)), rep=maybe(*reps))),
        "staff": (
            6,
            lambda: dict(
                rep=maybe(*reps),
                caption=maybe("Sr CLINICAL Account Exec", "clinical account", "Clerk"),
            ),
        ),
        "expense": (
            30,
            lambda: dict(
                rep=maybe(*reps),
                start_date=maybe(rng.day(_sample_months())),
                amount=maybe(*CASH),
            ),
        ),
        "material": (
            12,
            lambda: dict(
                caption=maybe("tube", "tip", "dye"), material=maybe(random_material())
            ),
        ),
    }
    for name in ("lag_patient", "lag_oon_payer", "lag_oon_patient"):
        sheet_specs[name] = (
            160,
            lambda: dict(
                start_date=maybe(*_sample_months()),
                horizon=maybe(*range(1, 7)),
                factor=maybe(0.0, 0.3, 0.95, 1.0),
            ),
        )
    return [
        dict(sheet=name, **factory())
        for name, (count, factory) in sheet_specs.items()
        for _ in range(count)
    ]


def _random_catalog(rng: RandomSampler) -> list[dict]:
    maybe = rng.maybe
    ids = [str(index) for index in range(8)]
    names = ("a", 'b, "c"', "é\n", "😀", "～", "")

    def random_explore() -> dict:
        return dict(
            name=maybe(*names),
            fields=maybe(dict(dimensions=rng.some(lambda: dict(name=maybe(*names))))),
        )

    payload_factories = {
        "catalog_model": lambda: dict(
            name=maybe(*names),
            project_name=maybe("warehouse", "Warehouse"),
            explores=rng.some(random_explore),
        ),
        "catalog_user": lambda: dict(
            id=maybe(*ids),
            email=maybe("a@x.example", "b@x.example", ""),
            is_disabled=maybe(True, False),
        ),
        "catalog_content": lambda: dict(
            id=maybe(*ids),
            name=maybe(*names),
            content_type=maybe("dashboard", "homepage", "look", "x"),
        ),
        "catalog_favorite": lambda: dict(
            user_id=maybe(*ids), content_metadata_id=maybe(*ids)
        ),
    }
    rows = []
    for name, factory in payload_factories.items():
        for _ in range(40):
            text = json.dumps(factory(), indent=maybe(1, nulls=0.8))
            rows.append(
                dict(
                    sheet=name,
                    payload=maybe(
                        *(text,) * 8,
                        text[:-1],
                        f"[{text}]",
                        text + "}",
                        text + text,
                        "",
                    ),
                )
            )
    return rows


def _random_player(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    return dict(
        player_id=index,
        site=rng.choice(("us_east", "us_metro", "ca_north", "pe_costa", "cax")),
        time_zone=maybe(
            "America/New_York",
            "America/Denver",
            "America/Mexico_City",
            "America/Lima",
            "Asia/Tokyo",
            "?",
        ),
        currency=rng.choice(("USD", "CAD", "COP", "PEN", "EUR")),
        signup_at=rng.moment(GAMING_DAYS[3:]),
        account_status=maybe("ACTIVE", "active", "CLOSED"),
        kyc_passed_at=maybe(rng.moment(GAMING_DAYS), nulls=0.4),
        first_deposit_at=maybe(rng.moment(GAMING_DAYS)),
        is_internal=maybe(*(False,) * 6, True),
    )


def _random_wager(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    played_at = rng.moment(GAMING_DAYS)
    return dict(
        wager_id=index,
        player_id=rng.choice((0, rng.randrange(26), rng.randrange(26))),
        played_at=played_at,
        loaded_at=played_at + timedelta(hours=rng.choice((0, 24, 40, 48, 900))),
        game_code=maybe("g", ""),
        game_type=maybe(
            "SPORTS", "Sports", "ſports", "SPORTS\n", "SLOT", "table", "CARD", "KENO"
        ),
        is_live_dealer=maybe(True, False, False),
        bet_count=maybe(0, 1, 7),
        stake=rng.choice((0, 10, 10, 25.5, -10, 400)),
        bonus_stake=maybe(0, 10),
        payout=maybe(0, 5, 10, 30),
        adjustment=maybe(0, -1.25),
        points=maybe(0, 3),
        bet_status=maybe(1, 2, 2, 3, 7, 9),
        reward_type=maybe("FREE_BET", "ODDS_BOOST", "PROFIT_BOOST", "free_bet"),
        boost=maybe(0, 2),
        is_retail=maybe(True, False, False),
    )


def _random_entry(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    occurred_at = rng.moment(GAMING_DAYS)
    event_types = (
        "LOGIN",
        "DEPOSIT",
        "WITHDRAWAL",
        "BONUS",
        "FREE_BET",
        "FREE_BET",
        "POINTS_CREDIT",
        "POINTS_DEBIT",
        "STORE_PURCHASE",
        "LOYALTY_LEVEL",
        "VIP_LEVEL",
        "POKER",
        "login",
    )
    return dict(
        entry_id=index,
        player_id=rng.choice((0, rng.randrange(26))),
        kind=rng.choice(event_types),
        occurred_at=occurred_at,
        loaded_at=occurred_at + timedelta(hours=rng.choice((0, 72, 900))),
        requested_at=maybe(occurred_at - timedelta(2)),
        ended_at=maybe(occurred_at + timedelta(seconds=rng.choice((-61, 1, 59, 7200)))),
        amount=maybe(0, 20, -20, 7.75),
        voided_amount=maybe(0, 5),
        pay_method=maybe("CARD", "BANK_TRANSFER"),
        entry_status=maybe("APPROVED", "DECLINED", "ACTIVE", "IN_USE"),
        product_code=maybe("COMBINED", "COMBINED", "CASINO"),
        new_level=maybe(1, 2, 11),
        prize=maybe(*PRIZES),
        poker=maybe(
            dict(
                game=maybe("cash", "sng", "mtt", "MTT"),
                winnings=maybe(0, 9),
                rake=maybe(1),
                ticket=maybe(0, 5),
            )
        ),
    )


def _random_opportunity(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    return dict(
        opportunity_id=index,
        created_at=rng.moment(("2018-10-01", "2018-10-01", "2018-10-31", "2019-04-15")),
        is_deleted=rng.random() < 0.1,
        stage=maybe("Prospect", "Closed Won"),
        forecast_category=maybe("Commit", "Omitted"),
        close_date=maybe("2019-01-31", "2019-02-01"),
        amount=maybe(*CASH),
        arr=maybe(*CASH),
        incremental_arr=maybe(*CASH),
    )


def _random_change(rng: RandomSampler, index: int) -> dict:
    changed_at = rng.moment(("2018-10-01", "2018-10-31", "2019-04-15")).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    fields = (
        "stage",
        "forecast_category",
        *("close_date",) * 3,
        "amount",
        "arr",
        "incremental_arr",
        "next_step",
    )
    return dict(
        change_id=index,
        opportunity_id=rng.choice((0, rng.randrange(44))),
        changed_at=changed_at,
        field_name=rng.choice(fields),
        old_value=rng.maybe(*LOGGED_VALUES),
        new_value=rng.maybe(*LOGGED_VALUES),
        is_deleted=rng.random() < 0.1,
        loaded_at=changed_at + timedelta(rng.choice((0, 140, 190))),
    )


def _random_subscription(rng: RandomSampler, index: int) -> dict:
    maybe, device_event_at = rng.maybe, "2019-01-01"
    return dict(
        subscription_id=f"s{index}",
        user_id=maybe(rng.randrange(12), rng.randrange(400)),
        env=maybe(*("PROD",) * 8, "STAGE"),
        plan_code=maybe("monthly", "monthly", "annual", "free", "test"),
        price_cents=maybe(0, 999, -1),
        sub_status=maybe("active", "active", "past_due", "CanCeled"),
        created_at=rng.moment(BILLING_DAYS),
        ended_at=maybe(rng.moment(BILLING_DAYS), nulls=0.4),
        devices=rng.some(
            lambda: dict(
                serial="d",
                joined_at=maybe(device_event_at),
                revoked_at=maybe(device_event_at, nulls=0.5),
            )
        ),
        partners=rng.some(
            lambda: dict(
                partner=maybe("p", "P"),
                removed_on=maybe(rng.day(BILLING_DAYS), nulls=0.3),
            )
        ),
    )


def _random_erp_line(rng: RandomSampler, index: int) -> dict:
    maybe = rng.maybe
    transaction_id = rng.randrange(60)
    header_rng = RandomSampler(transaction_id)
    return dict(
        erp_line_id=index,
        transaction_id=transaction_id,
        tran_date=header_rng.choice(("2009-03-31", "2018-04-01")),
        transaction_type="Sales Order" if transaction_id < 12 else "Item Fulfillment",
        created_from_id=header_rng.maybe(*range(14)),
        tran_status=header_rng.maybe(*("Shipped",) * 5, "Packed"),
        customer_code=header_rng.maybe("c1", "c2", nulls=0.3),
        channel=header_rng.maybe(
            "Reseller", "Builder", "ISP", "E-commerce", "Retail", "RMA"
        ),
        gl_account=maybe(*("finished_goods",) * 4, "revenue"),
        sku=maybe("A010011", "A010001", "É010011", "A\n😀0011", "PKG-1", "a01001"),
        pack_size=maybe(1, 3),
        item_count=maybe(0, -2, -2, 2),
        gross_amount=maybe(*CASH),
        units=rng.some(
            lambda: dict(
                serial=maybe("1", "2", "3"),
                end_customer=maybe("e", "c1", "", nulls=transaction_id % 3 / 2),
            )
        ),
    )


def _random_order_tables(rng: RandomSampler) -> dict[str, list[dict]]:
    maybe = rng.maybe
    orders = [
        dict(
            o_orderkey=index,
            o_custkey=maybe(*range(14)),
            o_orderstatus=maybe("F", "o", "P"),
            o_totalprice=maybe(1.5, 20.0),
            o_orderdate=maybe(rng.moment(_sample_months()[:2])),
            o_orderpriority=maybe("1-URGENT", "1-urgent", "2-HIGH"),
        )
        for index in range(200)
    ]
    customers = [
        dict(
            c_custkey=key,
            c_nationkey=maybe(*range(5)),
            c_acctbal=maybe(5.0, 7.0),
            c_mktsegment=maybe("A", "a"),
        )
        for key in range(12)
    ]
    nations = [
        dict(n_nationkey=key, n_name=f"n{key}", n_regionkey=key % 3) for key in range(4)
    ]
    regions = [dict(r_regionkey=key, r_name=f"r{key}") for key in range(2)]
    return {
        "orders": orders,
        "customer": customers,
        "nation": nations,
        "region": regions,
    }
