"""Small tables with ties, boundary values, duplicates and dirty data, skewed to one account.

All data here, including the malformed payloads and documents, is synthetic.
"""

import csv
import io
import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from cardlake.schemas import RAW_FIELDS
from tests.support import message, payment, make_rate_message

_DIRTY_VALUES = {
    "user_id": [None, "", "07", "7 "],
    "card_id": [None, ""],
    "year_text": [None, "", "24", "2019", "x" * 300, "../2024"],
    "month_text": [None, "", "02", "13", "١"],
    "day_text": [None, "", "01", "31", "1/2"],
    "time_text": [None, "", "6:21", "24:00", "12:30:45", "noon", "7", "12:00\n"],
    "amount_text": [
        None,
        "",
        "N/A",
        "$1,234.50",
        "$$2",
        "$1e3",
        " $5.0 ",
        "-$20",
        "$0",
        "$1.005",
    ],
    "use_chip": [None, "", "yes", "Chip Read"],
    "merchant_name": [
        None,
        "",
        ' "Odd", Ltd ',
        "a\nb",
        "a\r\nb",
        "back\\",
        "Café",
        "😀",
        "～",
    ],
    "merchant_city": [None, "", " North"],
    "merchant_state": [None, "", "aa", " AA ", " "],
    "zip": [None, "", "#1"],
    "mcc": [None, "", "742", "0742"],
    "errors": [None, " ", ",", "Bad PIN, bad pin,Timeout"],
    "fraud_label": [None, "", "yes", "Yes "],
}
_DELAYS = [
    timedelta(minutes=m)
    for m in (0, 0, 0, 0, 30, 60, 60, 61, 120, 1440, 1441, -30, -1440)
]
_MICROSECOND = timedelta(microseconds=1)


def tables():
    """Generate rows for each input table. Set `TEST_SEED` for a different random dataset."""
    rng = random.Random(int(os.environ.get("TEST_SEED", "1")))
    history = _generate_payments(rng, datetime(2023, 12, 20), 700)
    recent = _generate_payments(rng, datetime(2024, 2, 20), 600)
    events = rng.sample(recent, 550) + rng.sample(recent, 60) + [recent[0]] * 40
    events += [
        fields | {"fraud_label": rng.choice(["Yes", "No", ""])}
        for fields in history[:80]
    ]
    return {
        "card_transactions": [
            {"row_id": 3 * n} | fields for n, fields in enumerate(recent)
        ][::-1],
        "lake_rows": _generate_lake_rows(rng, history),
        "tx_messages": _generate_messages(rng, events),
        "rate_messages": _generate_rate_messages(rng),
        "rate_polls": _generate_polls(rng),
        "tx_files": _files(rng, recent),
    }


def _random_timestamp(rng, start):
    """Sample a timestamp from a coarse grid, so ties and exact hour or day gaps are common."""
    day = rng.choice([0, 1, 4, 8, 9, 10, 11, 12, 17, 30, 31, 39])
    minute = rng.choice([0, 0, 30, 60, 61, 120, 480, 780, 1380, 1410, 1439])
    return start + timedelta(days=day, minutes=minute)


def _generate_payments(rng, start, n_payments):
    payments = []
    for _ in range(n_payments):
        if payments and rng.random() < 0.15:
            fields = dict(rng.choice(payments))
        else:
            user = rng.choice([0] * 5 + list(range(1, 11)))
            fields = payment(
                _random_timestamp(rng, start),
                user_id=str(user),
                card_id=rng.choice("001"),
                amount_text=rng.choice(
                    ["$5.00", "$20.00"] * 12 + ["$-20.00"] * 6 + ["$950.25"]
                ),
                use_chip=rng.choice(["Yes", "No"]),
                merchant_name=f"Shop {rng.choice([user, user, user + 1, 99])}",
                merchant_city=rng.choice(["North", "South"]),
                errors=rng.choice([""] * 6 + ["Bad PIN"]),
            )
        fields["merchant_state"] = rng.choice(["AA", "AA", "BB", "CC"])
        fraud_rate = 0.7 if fields["merchant_name"] == "Shop 1" else 0.12
        fields["fraud_label"] = "Yes" if rng.random() < fraud_rate else "No"
        payments.append(fields)
    for name, dirty_values in _DIRTY_VALUES.items():
        payments += [
            rng.choice(payments) | {name: text}
            for text in dirty_values
            for _ in range(2)
        ]
    payments += [dict.fromkeys(RAW_FIELDS)] * 2
    rng.shuffle(payments)
    return payments


def _parse_event_time(fields, fallback):
    try:
        parts = (
            fields[name]
            for name in ("year_text", "month_text", "day_text", "time_text")
        )
        return max(datetime.strptime(" ".join(parts), "%Y %m %d %H:%M"), fallback)
    except (TypeError, ValueError):
        return fallback


def _generate_lake_rows(rng, payments):
    rows = []
    for fields in payments:
        written_at = (
            _parse_event_time(fields, datetime(2023, 12, 1)) + rng.choice(_DELAYS) * 9
        )
        amount = fields["amount_text"] or ""
        rows.append(
            {name: value or None for name, value in fields.items()}
            | {
                "batch_id": written_at.day * 7 % 31,
                "written_at": written_at,
                "amount_usd": (
                    Decimal(amount[1:]) if amount.endswith((".00", ".25")) else None
                ),
                "exchange_rate": Decimal(
                    rng.choice(["24100.5"] * 30 + ["24200", "25000"])
                ),
            }
        )
    outlier = {"amount_usd": Decimal("9999999999999999.99"), "user_id": "whale"}
    rows += [
        rows[0] | outlier,
        rows[1] | {"user_id": "", "zip": ""},
        rows[2] | {"day_text": ""},
    ]
    return rows + [row for row in rows if row["batch_id"] == 7]


def _generate_messages(rng, payments):
    start = datetime(2024, 2, 20)
    valid = message(0, start, payments[1])["payload"]
    malformed = [None, b"", b" ", b"{}", b"null", b"[1]", b"\xff\xfe", b"{'User': '1'}"]
    malformed += [valid[:-1], valid + b" x", valid + b"," + valid, b"[" + valid + b"]"]
    malformed += [b'{"User": 7, "user": "8", "Extra": {"Card": "9"}, "Amount": -20}']
    arrivals = [
        (_parse_event_time(fields, start) + rng.choice(_DELAYS), fields)
        for fields in payments
    ]
    arrivals += [(_random_timestamp(rng, start), payload) for payload in malformed]
    rng.shuffle(arrivals)
    return [
        message(
            n // 3,
            arrived_at + rng.choice([0, 0, 0, 1, -1]) * _MICROSECOND,
            body,
            n % 3,
        )
        for n, (arrived_at, body) in enumerate(arrivals)
    ]


def _generate_rate_messages(rng):
    messages = []
    for offset in rng.sample(range(1000), 260):
        start = rng.choice([datetime(2023, 12, 21), datetime(2024, 2, 20)])
        quoted_at = (
            _random_timestamp(rng, start) + rng.choice([0, 0, 1, -1]) * _MICROSECOND
        )
        rate = rng.choice(
            [24100] * 8 + [24200, "24150.5", 24582, 24583, 241000, 0, -1, None, "x"]
        )
        currency = rng.choice(["USD"] * 12 + ["usd", "EUR", "EUR", "", None])
        arrived_at = quoted_at + rng.choice(_DELAYS) * rng.choice([1, 1, 5])
        messages.append(
            make_rate_message(offset, rate, quoted_at, arrived_at, currency)
        )
    bodies = [
        {"currency": "USD", "timestamp": "2024-01-01T00:30:00"},
        {"currency": "USD", "rate": 24321.5, "timestamp": "2024-02-30T00:00:00"},
        {"currency": "USD", "rate": 1e8, "timestamp": "2024-01-01T00:31:00"},
        {"currency": "USD", "rate": "0.00004", "timestamp": "2024-01-01T00:32:00"},
    ]
    payloads = [*map(json.dumps, bodies), None, '{"currency": "USD", "rate": 2']
    return messages + [
        message(1000 + n, datetime(2024, 3, 1), payload) | {"msg_key": b"USD"}
        for n, payload in enumerate(payloads)
    ]


def _generate_polls(rng):
    def entry(code, rate):
        return f'<Exrate CurrencyCode="{code}" Transfer="{rate}"/>'

    def row(code, rate):
        return f"<tr><td>{code}</td><td></td><td>1</td><td>2</td><td>{rate}</td></tr>"

    def table(rows, classes='"board table-responsive"'):
        return f"<table class={classes}><thead>{row('USD', 1)}</thead><tbody>{rows}</tbody></table>"

    def make_response_bodies(rate):
        usd = entry("USD", rate)
        xml_feeds = [
            f"<List>{entry('EUR', '26,000')}{usd}{entry('USD', 1)}</List>",
            f"<List><!-- {entry('USD', 2)} --><Group><Deep>{usd}</Deep></Group></List>",
            f"<List>{entry('USD', '-')}{usd}{entry('usd', 3)}{entry('', 4)}<Exrate/></List>",
            f"<List>{entry('USD', 0)}{entry('JPY', '1e8')}{entry('THB', '-6.9')}</List>",
            *[f"<List>{usd}", f"<List>{usd}</List>x", usd, "", None],
        ]
        html_pages = [
            table(
                row("<b> usd </b>", f"&nbsp;{rate}")
                + row("EUR", "26&comma;300")
                + row(" ", 1)
            ),
            table(
                f"<!-- {row('USD', 2)} --><tr><td>USD</td></tr>{row('U<i>S</i>D', rate)}"
            ),
            table(row("USD", 3), '"table-responsive-sm"')
            + table(row("USD", rate).upper()),
            table(row("USD", "-") + row("USD", rate), "table-responsive title='a>b'"),
            *["<p>Closed</p>", "", None],
        ]
        return {"xml_body": rng.choice(xml_feeds), "html_body": rng.choice(html_pages)}

    start = datetime(2024, 2, 21)
    return [
        {
            "poll_id": poll_id,
            "polled_at": _random_timestamp(rng, start)
            + rng.choice([0, 1]) * _MICROSECOND,
        }
        | make_response_bodies(f"24,{rng.randrange(100, 999)}.90")
        for poll_id in rng.sample(range(500), 200)
    ]


def _files(rng, payments):
    csv_texts = [
        "",
        "\ufeff",
        ",".join(RAW_FIELDS.values()),
        "User,User,Card\n1,2,3\n4\n\n,\n \n",
    ]
    for n_rows in (1, 5, 20, 40, 300):
        columns = rng.sample(list(RAW_FIELDS), 15 if n_rows > 5 else 13)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\r\n"])
        )
        writer.writerow([*(RAW_FIELDS[name] for name in columns), "Note"])
        for fields in rng.sample(payments, n_rows):
            cells = [*(fields[name] for name in columns), "a note", "stray"]
            writer.writerow(cells[: rng.choice([12] + [16] * 20 + [17])])
        csv_texts.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    return [
        {
            "file_id": n,
            "file_name": "tx.csv",
            "landed_at": datetime(2024, 4, 1),
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts + csv_texts[-2:])
    ]
