"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan

HEADER = "Store,DayOfWeek,Date,Sales,Customer,Open,Promo,StateHoliday,SchoolHoliday"
QUOTE_HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"
DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(70)]
START = datetime(2024, 1, 1, tzinfo=UTC)


def generate_tables(seed=0):
    """Generate the rows of each table, keyed by table name."""
    generators = [
        store_days,
        store_export_lines,
        stock_quotes,
        quote_files,
        index_quotes,
        watchlists,
        income_counts,
        skewed_samples,
        embeddings,
    ]
    return {
        generator.__name__: generator(random.Random(seed)) for generator in generators
    }


def store_days(rng):
    dates = [
        "2024-01-01",
        "2024-01-02",
        "2024-02-29",
        "2024-02-30",
        "2024-1-2",
        "02.01.2024",
    ]
    dates += ["", None, "2024-01-02 ", "2024-01-02\n", "0000-01-01"]
    edge_case_sales = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        0.0,
        934.0,
        8000.0,
        -250.5,
        99999.0,
        30000.0,
    ]
    delay_hours = [0, 47, 48, 71, 72, 2000]
    sales_by_store = {
        1: [round(rng.gauss(7000, 900), 2) for _ in range(120)] + edge_case_sales * 2,
        2: [float(rng.randrange(5)) for _ in range(60)] + [20.0, 40.0, 80.0, 400.0],
        3: [0.1] * 23,
        4: [5.0],
        5: [None, nan],
        6: [7.0] * 9 + [8.0, 6.0],
        7: [1.0, 2.0],
        2**60 + 1: [1.5, 2.5, 4.0, 4.0],
        None: [10.0, 20.0, 30.0, None],
    }
    reports = [
        (
            store_id,
            rng.choice([*range(8), None]),
            rng.choice(dates[:3] * 4 + dates),
            sales,
            rng.choice([None, 0, 3, 3, 7, 7, 12, rng.randrange(900)]),
            rng.choice([1, 1, 1, 1, 1, 0, None]),
            rng.choice([0, 1] * 5 + [2, None]),
            rng.choice(
                ["0"] * 9 + ["a", "A", " a", "ä", "", "\U0001d11e", "\uffee", None]
            ),
            rng.choice(["0", "0", "1", "1", "", None]),
            START + timedelta(hours=rng.choice(delay_hours), seconds=-rng.randrange(2)),
        )
        for store_id, amounts in sales_by_store.items()
        for sales in amounts
    ]
    reports += reports[:15]
    rng.shuffle(reports)
    return [(i * 3, *report) for i, report in enumerate(reports)]


def store_export_lines(rng):
    sales = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        '"1,200.00"',
        " 12 ",
        '"13.5"',
        "1.2E+3",
        "+7",
    ]
    sales += [
        "-0",
        "1e400",
        "1d",
        "0x1p3",
        "5.",
        ".5",
        "\t5",
        "5 €",
        "١",
        '""',
        "8000",
        "99999",
    ]
    store_ids = [
        "1",
        "001",
        " 2 ",
        "+2",
        '"3"',
        "S-23",
        "",
        "9",
        "1.0",
        "9223372036854775808",
    ]
    customer_counts = ["5", " 6", "7.5", "", "2147483648", "unknown", "-3"]

    def make_csv_line(amount):
        day = rng.choice(["2024-04-01", '"2024-04-01, evening"', "", " 01.04.2024 "])
        holiday = rng.choice(["0", '"a"', '"say ""no"""', "back\\slash"])
        return f"{rng.choice(store_ids)},3,{day},{amount},{rng.choice(customer_counts)},1,0,{holiday},1"

    well_formed = [make_csv_line(round(rng.gauss(7000, 900))) for _ in range(80)]
    malformed = ["", "   ", "1", "1,2", "1,2,x,40", ",,,,,,,,", "#1,2,x,4,5,1,1,0,0"]
    malformed += [well_formed[0] + ",", well_formed[1] + ',"more, ""text""",end']
    lines_by_file = {
        "april.csv": [
            HEADER,
            *well_formed[:50],
            HEADER,
            *malformed,
            *well_formed[:3],
            HEADER.lower(),
        ],
        "a/b c=%.csv": [HEADER.lower(), *map(make_csv_line, sales * 2), HEADER.lower()],
        "may.csv": [HEADER, *well_formed[50:]],
        "header only.csv": [HEADER],
        "no header.csv": ["1,1,2024-04-02,500,5,1,0,0,0", well_formed[4]] * 2,
        "": ["", HEADER, well_formed[5], ""],
    }
    rows = [
        (file_name, 2 * i + 3, line)
        for file_name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _random_walk(rng, num_days):
    price = rng.uniform(20, 90)
    return [price := round(price + rng.gauss(0, 1), 1) for _ in range(num_days)]


def stock_quotes(rng):
    base_prices = _random_walk(rng, 70)
    prices_by_symbol = {
        f"S{i}": _random_walk(rng, rng.choice([45, 70, 70])) for i in range(9)
    }
    prices_by_symbol |= {
        "BASE": base_prices,
        "base": [2 * price + 1 for price in base_prices],
        "\uffee": base_prices,
        "\U0001d11e": base_prices,
        "FROZEN": [0.1] * 70,
        "THAWED": [0.3] * 50 + base_prices[50:],
        "THIRTY": base_prices[:30],
        "SHORT": base_prices[:29],
        "ONE": [5.0],
        "NONE": [None, nan, inf],
    }
    rows = []
    for symbol, prices in prices_by_symbol.items():
        for day, price in zip(DAYS, prices):
            fetched_at = START + (day - DAYS[0])
            volume = rng.choice(
                [100, 110, 120, 130, 140, 150, 160, 170, None, 5_000_000_000]
            )
            open_price = rng.choice([price, 40.0, 60.0, None, nan])
            quote = (
                symbol,
                day,
                open_price,
                inf,
                1.0,
                price,
                7 if symbol == "FROZEN" else volume,
            )
            rows += [(*quote, price, fetched_at)] * rng.choice([1, 1, 1, 2])
            if symbol[1:].isdigit() and rng.random() < 0.1:
                revised_price = rng.choice([None, nan, price + 1])
                rows.append(
                    (*quote[:-1], None, revised_price, fetched_at + timedelta(days=3))
                )
    rng.shuffle(rows)
    return rows


def quote_files(rng):
    def make_csv_lines(prices):
        return [
            f"{day},1.5,2,1,{price},3000000000,{price}"
            for day, price in zip(DAYS, prices)
        ]

    valid_lines = make_csv_lines(_random_walk(rng, 40))
    bad_lines = [
        "",
        "  ",
        f"{DAYS[50]},null,null,null,null,null,null",
        f"{DAYS[51]},1,2",
        *valid_lines[:2],
    ]
    bad_lines += [f"{DAYS[52]},x,2,1,1,7.5,", "2024-02-30,1,2,1,1,5,1"]
    bad_lines += [f"{DAYS[53]},1,2,1,1,5,1,extra"]
    return [
        ("LF", "\n".join([QUOTE_HEADER, *valid_lines, *bad_lines]) + "\n"),
        ("CRLF", "\r\n".join([QUOTE_HEADER, *valid_lines, *bad_lines]) + "\r\n"),
        ("null", "\n".join([QUOTE_HEADER, *make_csv_lines([0.1] * 20)])),
        ('a,"b"\n+ %', "\r\n".join([QUOTE_HEADER, *valid_lines[:1]])),
        ("", "\n".join([QUOTE_HEADER, *valid_lines[5:9]])),
        ("007", QUOTE_HEADER + "\n"),
        ("EMPTY", ""),
        ("MISSING", None),
    ]


def index_quotes(rng):
    prices = _random_walk(rng, 70)
    prices[3], prices[8], prices[9] = None, nan, inf
    daily_prices = [(day, price) for day, price in zip(DAYS, prices) if day.day != 20]
    return [
        (day, price, price, price, price, 1000, price) for day, price in daily_prices
    ]


def watchlists(rng):
    symbols_by_watchlist = {
        1: sorted({row[0] for row in stock_quotes(rng)}),
        2: ["S1", "S1", "S2", "s3", " S4", None, "UNKNOWN", "NONE"],
        3: ["BASE"],
        4: [None],
    }
    return [
        (watchlist_id, symbol)
        for watchlist_id, symbols in symbols_by_watchlist.items()
        for symbol in symbols
    ]


def income_counts(rng):
    edge_case_incomes = [
        None,
        "",
        "..",
        "11,780",
        "NaN",
        " 25000 ",
        "3.1e+4",
        "60000",
        "0",
        "10000",
    ]
    age_bands = ["20-24", "20–24", "25-29", "30-34", "", None]

    def random_count():
        return rng.choice(
            [None, -4, 0, rng.randrange(200), rng.randrange(200), rng.randrange(200)]
        )

    incomes = edge_case_incomes * 2 + [str(rng.randrange(60000)) for _ in range(80)]
    rows = [
        (
            1,
            rng.choice([2020, 2021, None]),
            rng.choice(age_bands),
            income,
            random_count(),
            random_count(),
        )
        for income in incomes
    ]
    rows += [rows[-1]] * 40
    rows += [
        (2, 2019, "20-24", f"{step * 0.15:.2f}", 10 + step, 20 - step)
        for step in range(7)
    ]
    rows += [(3, 2018, band, "500", 4, 6) for band in age_bands[:3]]
    rows += [(4, 2017, age_bands[step], str(step), 5, None) for step in range(4)]
    rows += [(5, 2016, "20-24", "70", None, 0), (5, 2016, "25-29", "90", -1, None)]
    rows += [(6, 2015, "20-24", "..", 1, 1), (7, None, None, None, None, None)]
    rng.shuffle(rows)
    return [(*row, None) for row in rows]


def skewed_samples(rng):
    invalid_values = [None, "", "NA", "NaN", "Infinity", "<0.5", "1,04"]
    rows = [(1, text, "30") for text in invalid_values] + [
        (1, " +2.5e1 ", text) for text in invalid_values
    ]
    for series_id in [1] * 400 + [2] * 60 + [None] * 5:
        baseline = rng.gammavariate(4, 7.5)
        rows.append((series_id, f"{baseline:.0f}", f"{baseline + rng.gauss(4, 6):.2f}"))
    rows += (
        [(3, "0.1", "0.1")] * 37
        + [(4, "30", "30")] * 3
        + [(5, "12.3", None), (6, "NA", "1")]
    )
    rng.shuffle(rows)
    return [(7 * i, *row) for i, row in enumerate(rows)]


def embeddings(rng):
    vectors = [[rng.gauss(0, 1), 0.1, rng.gauss(5, 2), nan] for _ in range(20)]
    vectors += [
        None,
        [],
        [1.0],
        [None, inf, -inf],
        vectors[0],
        [0.0, 0.1, 1.0, None, 3.0],
    ]
    return [(i, vector, 0) for i, vector in enumerate(vectors)]
