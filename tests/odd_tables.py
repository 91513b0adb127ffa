"""Test data for small raw tables in which nearly every row is an edge case.

All names, addresses, numbers and malformed files are synthetic. Values are drawn from
short lists so that ties, duplicate keys and boundary cases are frequent.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from accountloom.functions.crm import PROBABILITY_BY_STAGE

BLANKS = [None, "", "  "]
TEXTS = [
    *(
        "plain",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "\t",
        "#hash",
        "null",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "{industry} %s",
        "Möbel",
        "ルミ",
        "😀",
        "￮",
    ),
]
HOSTS = [f"{name}.example" for name in "ab cd ef gh ij kl mn op qr st www.uv é".split()]
DOMAINS = [*HOSTS, " AB.example ", "CD.EXAMPLE", "elsewhere.example", *BLANKS]
MAILBOXES = ["ann", "bo", "cy", "dé", "info", "support", "info.desk", "a@b"]
COMPANIES = [
    *(
        "Velt",
        "Velt Inc",
        "Velt Inc LLC",
        "VELT, INC.",
        "Veld",
        "Vetl",
        "Incline",
        "Inc",
        "LLC.",
    ),
    *(
        "Oster Mill",
        "Oster  Mill",
        "Öster Mill",
        "Oster Mills",
        "Aster Hill",
        "Inc Oster",
        "X",
    ),
    *(
        "😀 Works",
        "😀😀 Works",
        "Quill & Sons " * 9,
        "Quilt & Sons " + "Quill & Sons " * 8,
    ),
]
FIRST_NAMES = ["Ann", " ann ", "Anne", "Ánn", "An", "Bo", "Bob", "😀", "Ann Bo"]
LAST_NAMES = ["Lee", "LEE", "Lea", "Le", "O'Lee", "Lee2", "Roe"]
STAGES = [*PROBABILITY_BY_STAGE, "closed won", "On Hold", *BLANKS]
SNAPSHOTS = [date(2024, 12, 31), date(2025, 1, 30), date(2025, 3, 1), date(2025, 3, 31)]
PATHS = [
    "/",
    "/demo",
    "/demo/x?y",
    "/Demo",
    "/product/a",
    "/pricing",
    "/compare",
    "/compare/b",
]
ANCHOR_TIMESTAMPS = [
    *(datetime(2024, 12, 31, 23), datetime(2025, 1, 30, 23), datetime(2025, 3, 1, 23)),
    *(datetime(2025, 3, 2, 1), datetime(2025, 3, 9, 1), datetime(2025, 3, 16, 1)),
    *(datetime(2025, 3, 24, 23), datetime(2025, 3, 31, 23)),
]
FIELDS = [
    "industry",
    "annual_revenue",
    "number_of_employees",
    "stage_name",
    "amount",
    "status",
]

CSV_CELLS = {
    "string": [
        "a@ab.example",
        "AB.example ",
        "cd.example",
        '"x,y"',
        '"a""b"',
        '""""',
        "é\r",
        "\\",
    ],
    "int": ["0", "7", "-3", "007", '"12"', "2147483647", "-2147483648"],
    "bigint": ["5", "-9223372036854775808", "3000000000"],
    "double": ["1", "2.50", "-0.5", '"3.25"'],
    "date": ["2025-03-01", "2024-02-29", '"2025-01-09"'],
}
MALFORMED_CSV_CELLS = [
    *(
        "n/a",
        '"1,204"',
        "2147483648",
        "9223372036854775808",
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "1e3",
    ),
    *("NaN", "٣", "2025-02-30", "2025-3-1", "2025-03-01 00:00", "0000-01-01"),
    *('"open', 'a"b', '"a"b', ' "a"', "a,b", " ", '""'),
]
JSON_VALUES = [
    *(
        '"Velt"',
        '" AB.example "',
        '"ab.example"',
        '"cd.example"',
        '"RETAIL"',
        '""',
        '" "',
        "null",
    ),
    *(
        '"caf\\u00e9 \\"1.50\\" \\\\"',
        '"😀"',
        '"\\ud83d\\ude00"',
        "true",
        "12",
        "-7",
        '"12"',
    ),
    *("12.0", "1.50", "1e3", "12345678.5", "2147483648", '"unknown"'),
]
MALFORMED_JSON_DOCUMENTS = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        '{"name": "Velt"}',
        "[1]",
        "[null]",
        '[{"name": "V"}, 2]',
    ),
    *(
        "[[]]",
        "[] []",
        "[]]",
        "[],[]",
        "[{}] x",
        "[{},]",
        "[{'name': 'V'}]",
        '[{"name": NaN}]',
    ),
    *(
        '[{"name": 01}]',
        '[{"name": 01.5}]',
        '[{"name": "a\tb"}]',
        "[{1.5: 2}]",
        '[{"a": "\\q"}]',
    ),
]
