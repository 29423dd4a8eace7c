"""Small synthetic input tables for tests. Much of the data is deliberately malformed."""

import csv
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from regilink.sources.shards import SHARD_COLUMNS

_ESTABLISHMENT = [
    "siret",
    "siren",
    "etatadministratifetablissement",
    "enseigne1etablissement",
    "denominationusuelleetablissement",
    "codepostaletablissement",
    "libellecommuneetablissement",
]
_REQUEST = ["request_id", "requested_at", "visitor_id"]

COLUMNS = {
    "sirene": [
        *_ESTABLISHMENT,
        "numerovoieetablissement",
        "typevoieetablissement",
        "libellevoieetablissement",
        "activiteprincipaleetablissement",
        "etablissementsiege",
        "datecreationetablissement",
        "datederniertraitementetablissement",
    ],
    "rna": SHARD_COLUMNS,
    "ban": [
        "id",
        "numero",
        "rep",
        "nom_voie",
        "code_postal",
        "nom_commune",
        "lon",
        "lat",
    ],
    "rna_csv_lines": ["file_path", "line_no", "line_text"],
    "sirene_updates": [
        "update_id",
        "changed_at",
        "published_at",
        "op",
        *_ESTABLISHMENT,
    ],
    "siret_requests": [*_REQUEST, "siret"],
    "search_requests": [*_REQUEST, "q", "dept", "postal_code"],
    "stats_requests": [*_REQUEST, "postal_code"],
    "raw_requests": [*_REQUEST, "action", "text", "area"],
    "link_reviews": ["review_id", "reviewed_at", "siret", "id_rna", "is_match"],
}


def _type(column: str) -> pa.DataType:
    if column.endswith("_at"):
        return pa.timestamp("us", "UTC")
    if column.endswith(("_id", "_no")):
        return pa.int64()
    return pa.bool_() if column == "is_match" else pa.string()


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema, padding short rows with nulls."""
    schema = pa.schema([(column, _type(column)) for column in COLUMNS[name]])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all ten tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> None:
    """Write each text to its relative path under ``folder``, without newline translation."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())


def write_raw_files(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the registry tables in ``tables`` as the raw CSV inputs for a refresh."""
    layouts = {
        "sirene": (",", ["StockEtablissement_utf8.csv"]),
        "rna": (";", ["rna_waldec_01.csv", "rna_waldec_02.csv"]),
        "ban": (";", ["adresses-france.csv"]),
    }
    for name in layouts.keys() & tables.keys():
        separator, files = layouts[name]
        rows = table(name, tables[name]).to_pylist()
        (folder / name).mkdir(parents=True)
        for i, file in enumerate(files):
            with open(folder / name / file, "w", encoding="utf-8", newline="") as out:
                writer = csv.DictWriter(
                    out, COLUMNS[name], delimiter=separator, lineterminator="\n"
                )
                writer.writeheader()
                writer.writerows(rows[i :: len(files)])
    return str(folder)


def siret(number: int) -> str:
    return f"{number:014d}"


def at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def _establishment(number, *values) -> tuple:
    return (number and siret(number), "000000000", *values)


HANDWRITTEN_TABLES = {
    "sirene": [
        _establishment(1, "A", "Club de Tennis", None, "75001", "Paris"),
        _establishment(2, "A", None, "Amis de la Nature", "69001", "Lyon"),
        _establishment(3, "F", "Judo", "Autre Nom", "01000", "Bourg-en-Bresse"),
        _establishment(4, "A", "ABC", None, "01000", "Bourg-en-Bresse"),
        _establishment(5, "A", "Le Club", None, "01000", "Bourg-en-Bresse"),
        _establishment(6, "A", "École", None, "13001", "Marseille"),
        _establishment(7, "A", "Pôle", None, "13001", "Marseille"),
        _establishment(8, "A", None, None, "75001", "Paris"),
        _establishment(9, "A", "Tennis", None, None, None),
        _establishment(10, "A", "Chorale", None, "97100", "Basse-Terre"),
        _establishment(11, "A", "Tennis", None, "92100", "Boulogne"),
        _establishment(None, "A", "Fantome", None, "75001", "Paris"),
    ],
    "rna": [
        ("W01", "Association Tennis", "75015", "Paris"),
        ("W02", "Tenis", "75001", "Paris"),
        ("W03", "Amis Nature", "69001", "Lyon"),
        ("W04", "Amis Nature", "69002", "Lyon"),
        ("W05", "Judo Club", "01000", "Bourg-en-Bresse"),
        ("W06", "Judos", "01000", "Bourg-en-Bresse"),
        ("W07", "ABC", "01000", "Bourg-en-Bresse"),
        ("W08", "La Federation", "01000", "Bourg-en-Bresse"),
        ("W09", "Ecole", "13001", "Marseille"),
        ("W10", "Pôle", "13001", "Marseille"),
        ("W11", "Chorale", "97400", "Saint-Denis"),
        ("W12", None, "75001", "Paris"),
        ("W13", "Tennis", None, "Paris"),
        (None, "Tennis", "75001", "Paris"),
    ],
    "ban": [
        ("a1", "1", None, "Av Victoria", "75001", "Paris", "2.3470", "48.8580"),
        ("a2", "2", None, "Rue St Denis", "75001", "Paris", "0", "0"),
        ("a3", "3", None, "Rue Ernest Renan", "69001", "Lyon", "4.83", "45.77006"),
        ("a4", "4", None, "Bd de Brou", "01000", "Bourg-en-Bresse", "5.2300", None),
        ("a5", "5", None, "Place St-Jean", "13001", "Marseille", "5,38", "43.3000"),
        ("a6", "6", None, "Rue Neuve", "92100", None, "2.2400", "48.8400"),
        ("a7", "7", None, "Rue Haute", None, "Paris", "2.3000", "48.8000"),
    ],
}

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Le Club",
    "ABC",
    "Judo",
    "Judos",
    "Judo Club",
    "Club de Tennis",
    "Tenis",
    "TENNIS CLUB DE TENNIS",
    "Tennis",
    "\u00a0Tennis ",
    "Tennis\t",
    "L'École",
    "E\u0301cole",
    "Ecole",
    "Pôle",
    "Amicale Laïque",
    "Amis de la Nature",
    "Amis Nature",
    "NATURE-AMIS",
    "Straße 75001",
    'Café "Le Zinc"; bar, tabac',
    "ligne\nsuivante",
    "retour\r\nchariot",
    "dos\\",
    "Œuvre ﬁne",
    "Москва клуб",
    "青岚坊青岚坊",
    "Chorale 🎵",
    "Chorale",
    "ABCDE",
    "ABCDE" + "X" * 15,
    "Comité des fêtes " * 60,
    "Comité des fêtes " * 59 + "et du tennis",
]
POSTAL_CODES = [
    None,
    "",
    "7",
    "75 001",
    "75001",
    "75001",
    "75001",
    "75015",
    "97100",
    "97400",
]
COMMUNES = [
    None,
    "",
    "Paris",
    "PARIS",
    "Saint-Étienne",
    "SAINT ETIENNE",
    "St Etienne",
    "Gießen",
]
SEARCHES = [
    None,
    "",
    "  ",
    "*",
    "???",
    "tennis",
    " TENNIS  club ",
    "tennis tennis",
    "école",
    "e\u0301cole",
    "l'ecole",
    "nature-amis",
    "tennis 75001",
    "paris",
    "ten",
    "ten*",
    "É*",
    "75*",
    "suivant*",
    "chorale*",
    "ten *",
    '"de la"',
    '"tennis 75001"',
    '"fetes comite des fetes"',
    '""',
    '"?"',
    '"club',
    "club NOT tennis",
    "judo OR chorale",
    "tennis OR club",
    "amis AND de nature",
    "tennis NOT club de",
    "l'ecole OR nature-amis",
    "club AND",
    "NOT club",
    "a AND AND b",
    "AND",
    "tennis and club",
    "name : 75001",
    "postal_code:75001",
    'name:"de tennis"',
    "city : paris",
    "NAME : tennis",
    "other : tennis",
    'name:""',
    "^club",
    "^75",
    '^"l ecole"',
    '^""',
    "^ club",
    "NEAR(amis nature, 2)",
    "NEAR(amis nature,1)",
    "NEAR(nature amis)",
    "NEAR(tennis tennis, 0)",
    'NEAR("club de" "de tennis" tennis, 0)',
    'NEAR(tennis "")',
    "NEAR(tennis 75001)",
    "NEAR(comite tennis, 3)",
    "NEAR(comite tennis, 99999999999999999999)",
    "NEAR(tennis)",
    "(tennis)",
    "((judo OR ten*) AND club) NOT de",
    "judo OR tennis AND club",
    "()",
    "(a OR b",
    "tennis NOT club NOT 75001",
    "tennis NOT (club NOT 75001)",
    '"de la" OR ten* NOT club',
    "tennis NOT club AND 75001",
    "(judo)OR(ecole)",
    "(club tennis) OR judo",
    "(_|_)",
    "(a & b)",
    "tennis OR tennis OR ten*",
    '"" OR judo',
    "judo AND (absent OR club) AND (j* OR absent)",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all ten tables from a few edge-case values, forcing duplicate keys and rows."""
    rng = random.Random(seed)
    pick = rng.choice
    sirets = [None, "", "123", siret(1) + "\n", *(siret(n * 40_000) for n in range(90))]
    rna_ids = [None, "", *(f"W{n:09d}" for n in range(45))]
    street_numbers = [None, "", "1", "1", "2"]
    street_types = [None, "AV", "Rue", "Rue"]
    street_names = [None, "", "St Denis", "St Denis", "Saint Denys", "Neuve"]
    dates = [None, "", "2024-01-01", "2025-03-02", "2025-13-45"]

    def random_time() -> datetime:
        return at(
            pick([0, 5, 10, 15, 30, 60, 65, 90, 120, 600]) + pick([0, 0, 1 / 60e6, 3])
        )

    def random_establishment() -> tuple:
        siret_value = pick(sirets)
        siren = pick([None, "", "000000001", *[siret_value and siret_value[:9]] * 20])
        names = pick(NAMES), pick(NAMES)
        return (
            siret_value,
            siren,
            pick([None, "A", "A", "F", "a"]),
            *names,
            pick(POSTAL_CODES),
            pick(COMMUNES),
        )

    def random_address() -> tuple:
        return pick(street_numbers), pick(street_types), pick(street_names)

    def random_association() -> tuple:
        address = pick(POSTAL_CODES), pick(COMMUNES), *random_address()
        theme = pick([None, "006000", "011000"])
        return (
            pick(rna_ids),
            pick(NAMES),
            *address,
            pick(NAMES),
            theme,
            "A",
            pick(dates),
            pick(dates),
        )

    def random_coordinate(centre: float) -> str | None:
        valid_values = [f"{centre + rng.uniform(-0.01, 0.01):.6f}"] * 20
        return pick(
            [
                None,
                "",
                "0",
                "NaN",
                "1e1",
                "2,35",
                " 2.3",
                "-181",
                "-0.00001",
                *valid_values,
            ]
        )

    def make_requests(count: int, make_fields) -> list[tuple]:
        return [
            (n, random_time(), pick([None, 1, 1, 1, 2, 3]), *make_fields(n))
            for n in range(count)
        ]

    areas = [None, None, None, "", "7", "75", "7_", "%", " 75", "75001", "97100"]
    texts = [
        *SEARCHES,
        *sirets[:20],
        "000 000 000\u00a040000",
        "\t",
        "００００００００００００００",
    ]
    tables = {
        "sirene": [
            (
                *random_establishment(),
                *random_address(),
                pick([None, "94.99Z"]),
                "true",
                None,
                pick(dates),
            )
            for _ in range(160)
        ],
        "rna": [random_association() for _ in range(70)],
        "ban": [
            (
                pick([None, *"abcdefghijklmnop"]),
                pick(street_numbers),
                None,
                pick(
                    [None, "", "Rue St Denis", "Rue Saint Denis", "Av Neuve", "Neuve"]
                ),
                pick(POSTAL_CODES[:-1]),
                pick(COMMUNES[:-2]),
                random_coordinate(2.35),
                random_coordinate(48.86),
            )
            for _ in range(250)
        ],
        "sirene_updates": [
            (n, random_time(), random_time(), pick("UUUUDX"), *random_establishment())
            for n in range(90)
        ],
        "siret_requests": make_requests(
            120, lambda _: [pick([*sirets, siret(7), "０" * 14])]
        ),
        "search_requests": make_requests(
            3 * len(SEARCHES), lambda n: [SEARCHES[n // 3], pick(areas), pick(areas)]
        ),
        "stats_requests": make_requests(
            30, lambda _: [pick([*POSTAL_CODES, "' OR 1=1 --"])]
        ),
        "raw_requests": make_requests(
            200,
            lambda _: [
                pick([None, "Search", "stats", *["search"] * 3]),
                pick(texts),
                pick(areas),
            ],
        ),
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in tables.items()
    }
    tables["link_reviews"] = [
        (
            n,
            random_time(),
            pick(sirets[1:40]),
            pick(rna_ids[1:20]),
            pick([None, True, False]),
        )
        for n in range(400)
    ]

    def format_line(values, quote_all: bool) -> str:
        def format_field(value: str) -> str:
            needs_quotes = quote_all or any(char in value for char in ';"\r\n')
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        return ";".join(format_field(value or "") for value in values)

    def make_shard(
        header: list[str], num_rows: int, prefix: str = "", newline: str = "\n"
    ) -> str:
        quote_all = pick([True, False])
        rows = [
            (random_association() * 2)[: pick([0, 3, 13, *[12] * 8])]
            for _ in range(num_rows)
        ]
        return prefix + "".join(
            format_line(row, quote_all) + newline for row in [header, *rows]
        )

    files = {
        "rna/rna_waldec_01.csv": make_shard(SHARD_COLUMNS, 30),
        "rna/rna_waldec_02.csv": make_shard(
            SHARD_COLUMNS, 30, prefix="\ufeff", newline="\r\n"
        ),
        "rna/mars 2025/rna_waldec_01+%20[b].csv": make_shard(SHARD_COLUMNS, 30),
        "rna/rna_waldec_header_only.csv": make_shard(SHARD_COLUMNS, 0),
        "rna/rna_waldec_reordered.csv": make_shard(SHARD_COLUMNS[::-1], 3),
        "rna/rna_waldec_blank.csv": "\n",
        "rna/rna_import_01.csv": make_shard(SHARD_COLUMNS, 3),
    }
    tables["rna_csv_lines"] = [
        (path, line_no, text)
        for path, content in files.items()
        for line_no, text in enumerate(content.split("\n")[:-1], start=1)
    ]
    rng.shuffle(tables["rna_csv_lines"])
    return tables
