"""A small synthetic market dataset covering most data quality issues the feeds can have.

The malformed amounts, response pages and files below are all synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from tests.builders import utc

ASSETS = ["0xAa", "0xaa", "0xBb", "0xCc", '0xÜn,"listed', "0xNoHolders"]
ACCOUNTS = [f"0xUser{i:02d}" for i in range(36)] + ["0xuser00", " 0xUser01", "0xÜser"]

_DECIMALS = dict(zip(ASSETS, (18, 0, 6, 24, 8, 2), strict=True))
_LAST_DAY = date(2025, 3, 2)
_DAYS = [
    _LAST_DAY - timedelta(offset)
    for offset in (32, 31, 30, 29, 9, 8, 7, 5, 4, 3, 2, 1, 0)
]
_RAW_DAYS = [_LAST_DAY + timedelta(offset) for offset in (-6, 0, 1, 3)]
_EVENT_TYPES = (
    ["supply", "borrow"] * 4 + ["withdraw", "repay"] * 2 + ["flashloan", "Supply"]
)
_BAD_AMOUNTS = [
    None,
    "",
    "NaN",
    "1.5e+21",
    "12.0",
    "0x1f",
    "-5",
    " 7",
    "7\n",
    "7d",
    "٣",
]
_BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"detail": "too many requests"}',
    '{"user_address": "0xUser00", "underlyingAsset": "0xAa", "blockNumber": 1, "logIndex": 1}',
    '[{"user_address": "0xUser00", "underlyingAsset": "0xAa"}, {"user_addr',
    '[{"user_address": "0xUser00", "underlyingAsset": "0xAa"}] and more',
    '[{"user_address": "0xUser00", "underlyingAsset": "0xAa"}, 5]',
    '[{"user_address": "0xUser00", "underlyingAsset": "0xAa"}, null]',
    '[[{"user_address": "0xUser00", "underlyingAsset": "0xAa"}]]',
    "[{'user_address': '0xUser00', 'underlyingAsset': '0xAa'}]",
    " [ ] ",
]


def edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all ten input tables with their rows in random order."""
    rng = random.Random(seed)
    actions = _actions(rng)
    tables = {
        "balances": _with_duplicates(rng, _balances(rng)),
        "reserves": _reserves(rng),
        "symbols": [
            ("0xAa", 'Å,"1"'),
            ("0xaa", " twin "),
            ("0xBb", " twin "),
            ("0xCc", None),
        ],
        "emodes": _with_duplicates(rng, _emodes(rng)),
        "actions": _with_duplicates(rng, actions),
        "balance_responses": _pages(rng, lambda: _balance_record(rng)),
        "reserve_responses": _pages(rng, lambda: _reserve_record(rng)),
        "event_responses": [
            (*page, rng.choice(_EVENT_TYPES))
            for page in _pages(rng, lambda: _event_record(rng, actions))
        ],
        "emode_files": _files(rng, lambda: _emode_line(rng)),
        "symbol_files": _files(rng, lambda: _symbol_line(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 12) + [rows[0]] * 40


def _amount(rng, asset):
    return str(int(10 ** rng.uniform(0, 5) * 10 ** _DECIMALS[asset]))


def _balances(rng):
    rows = []
    for account in ACCOUNTS[6:]:
        for asset in rng.sample(ASSETS[:-1], rng.randint(1, 4)):
            amounts = None
            for day in _DAYS:
                if not amounts or rng.random() < 0.25:
                    amounts = [rng.choice(["0", _amount(rng, asset)]) for _ in range(2)]
                reported = [
                    rng.choice(_BAD_AMOUNTS) if rng.random() < 0.04 else x
                    for x in amounts
                ]
                if rng.random() < 0.9:
                    rows.append((day, account, asset, _DECIMALS[asset], *reported))
    tied_rows = [
        (day, account, "0xBb", 6, "0500000000", "0")
        for day in _DAYS
        for account in ACCOUNTS[:6]
    ]
    max_precision_rows = [
        (_DAYS[0], account, ASSETS[4], 8, "9" * 78, "1" + "0" * 54)
        for account in ACCOUNTS[:3]
    ]
    bad_debt_row = (_DAYS[-2], "0xDefaulter", "0xBb", 6, "0", "900000000")
    return [*rows, *tied_rows, *max_precision_rows, bad_debt_row]


def _reserves(rng):
    rows = []
    for day in [*_DAYS, _LAST_DAY - timedelta(6)]:
        for asset in ASSETS if day > _DAYS[5] else ASSETS[:4]:
            indices = [str(10**27 + rng.randrange(10**26)) for _ in range(2)]
            price = rng.uniform(0.7, 1.4)
            if asset != "0xBb":
                indices = [
                    rng.choice(["", "1e27"]) if rng.random() < 0.05 else x
                    for x in indices
                ]
                price = (
                    rng.choice([None, float("nan"), 0.0])
                    if rng.random() < 0.1
                    else price
                )
            rows.append(
                (day, asset, *indices, price, rng.choice([0, 7000, 8250, 8250]))
            )
    return rows


def _emodes(rng):
    days = [
        *_DAYS,
        date(2022, 12, 31),
        date(2023, 1, 27),
        date(2024, 6, 1),
        date(2025, 4, 1),
    ]
    return [
        (
            rng.choice(days),
            rng.choice([*ACCOUNTS[4:-4], None, ""]),
            2**31 + rng.randrange(4),
            rng.choice([0, 0, 0, 1, 2, -1, None]),
        )
        for _ in range(170)
    ]


def _actions(rng):
    """Generate events clustered around midnight, with timestamps out of block number order."""
    days = [
        *_DAYS[-5:] * 3,
        date(2024, 8, 26),
        date(2024, 8, 27),
        date(2024, 11, 30),
        _DAYS[0],
    ]
    rows = []
    for i in range(900):
        day = rng.choice(days)
        block_time = utc(day.year, day.month, day.day) + timedelta(
            minutes=5 * rng.randint(-14, 14)
        )
        account = rng.choice([*ACCOUNTS, None]) if i % 3 else ACCOUNTS[10]
        sender = (
            rng.choice([*ACCOUNTS, "0xDefaulter", None])
            if rng.random() < 0.06
            else account
        )
        event_type = rng.choice(_EVENT_TYPES)
        parties = (
            (sender, account) if event_type in ("supply", "borrow") else (account, None)
        )
        feed_date = day + timedelta(rng.choice([0] * 9 + [9]))
        amount = rng.choice([*_BAD_AMOUNTS[:4], "9" * 60, *["1500"] * 20])
        block, log_index = divmod(i, 7)
        rows.append(
            (
                feed_date,
                event_type,
                *parties,
                rng.choice(ASSETS),
                amount,
                block,
                log_index,
                block_time,
            )
        )
    delegated_borrow = (
        _LAST_DAY,
        "borrow",
        ACCOUNTS[9],
        "0xDefaulter",
        "0xBb",
        "1",
        999,
        0,
        utc(2025, 3, 2),
    )
    return [*rows, delegated_borrow]


def _pages(rng, make_record):
    def make_valid_body():
        records = []
        for _ in range(rng.randint(1, 14)):
            fields = [field for field in make_record().items() if rng.random() > 0.03]
            records.append(dict(rng.sample(fields, len(fields))))
        return json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    dates = [day.strftime("%Y-%b-%d") for day in _RAW_DAYS]
    pages = [
        (rng.choice(dates), body)
        for body in [make_valid_body() for _ in range(40)] + _BAD_BODIES
    ]
    pages.append(("2025-Feb-30", make_valid_body()))
    return [
        (i, day, utc(2025, 3, 6, rng.randrange(3)), body)
        for i, (day, body) in enumerate(rng.sample(pages, len(pages)))
    ]


def _random_str_or_int(rng, value):
    return rng.choice([str(value), int(value)])


def _balance_record(rng):
    asset = rng.choice(ASSETS)
    return {
        "user_address": rng.choice([*ACCOUNTS[:20], None]),
        "underlyingAsset": asset,
        "decimals": rng.choice([_DECIMALS[asset]] * 20 + ["many", 6.5, None]),
        "scaledATokenBalance": _random_str_or_int(rng, _amount(rng, asset)),
        "scaledVariableDebt": _random_str_or_int(
            rng, rng.choice([0, _amount(rng, asset)])
        ),
        "source": {"cached": [True, {"decimals": 1}]},
    }


def _reserve_record(rng):
    return {
        "underlyingAsset": rng.choice([*ASSETS, None]),
        "liquidityIndex": _random_str_or_int(rng, 10**27 + rng.randrange(10**26)),
        "variableBorrowIndex": _random_str_or_int(rng, 10**27 + rng.randrange(10**26)),
        "underlyingTokenPriceUSD": rng.choice(
            [rng.uniform(1, 2)] * 12 + [3, 2e-11, "n/a", "NaN"]
        ),
        "reserveLiquidationThreshold": rng.choice([7500] * 6 + ["none", None]),
        "config": rng.choice(
            [{"frozen": True}, {"frozen": False, "paused": 1}, {}, None, "shut"]
        ),
    }


def _event_record(rng, actions):
    existing_key = rng.choice(actions)[6:8]
    new_key = (2**31 + rng.randrange(9), rng.randrange(9))
    block, log_index = rng.choice([existing_key, new_key])
    return {
        "blockNumber": rng.choice([block] * 20 + ["pending"]),
        "logIndex": log_index,
        "timestamp": rng.choice(
            [1_741_000_000 + rng.randrange(10**5)] * 20 + [1.5, None]
        ),
        "reserve": rng.choice(ASSETS),
        "user": rng.choice([*ACCOUNTS[:20], None]),
        rng.choice(["onBehalfOf", "onBehalfOf", "to"]): rng.choice(ACCOUNTS[:20]),
        "amount": _random_str_or_int(rng, rng.randrange(10**70)),
    }


def _files(rng, make_row):
    objects = [("users_balances_snapshot_date=2025-03-02/empty.csv", "")]
    for i, day in enumerate([*_RAW_DAYS[1:] * 7, "2025-02-30", "latest"]):
        rows = [make_row() for _ in range(rng.randint(0, 6))]
        columns = [name for name in make_row() if rng.random() > 0.04]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(columns, len(columns)),
            extrasaction="ignore",
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        writer.writerows(rows)
        body = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        key = f"daily/users_balances_snapshot_date={day}/{i}.csv"
        objects.append((key, rng.choice([body, body.rstrip("\r\n")])))
    return objects


def _emode_line(rng):
    return {
        "": rng.randrange(9),
        "active_user_address": rng.choice([*ACCOUNTS, ""]),
        "snapshot_block": rng.choice(
            [2**31 + rng.randrange(6)] * 12 + ["", "soon", 2**63, "7.0"]
        ),
        "emode": rng.choice(["0", "0", "1", "1.0", "2", "", "1.5", "on"]),
        "note": rng.choice(["", 'said "hi",\r\nthen left']),
    }


def _symbol_line(rng):
    return {
        "underlyingAsset": rng.choice([*ASSETS[1:], "0xNew", ""]),
        "name": rng.choice(["Plain", "Bridged, wrapped", 'The "best"\nvault']),
        "symbol": rng.choice(["", "", "AB", "ØRE", 'Q"T', "X,Y", " pad "]),
    }
