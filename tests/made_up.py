"""Generators for edge-case test tables. All values, including the corrupted text, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caseload import dictionary
from caseload.layout import NOTIFICATIONS
from caseload.operators.rows import create_local_df
from caseload.sources import folder

MUNICIPALITIES = [dictionary.HOME_MUNICIPALITY, *(f"1000{n:02d}" for n in range(11))]
UNITS = [f"00000{n:02d}" for n in range(8)]
STATES = ["AA", "BB", "CC"]

_BAD_DATES = [
    "",
    " 2024-03-05",
    "2024-03-05 ",
    "2024-03-05\n",
    "2024-02-30",
    "2023-02-29",
    "31/04/2024",
    "2024-03-05 24:00:00",
    "2024-03-05 10:60:00",
    "2024-03-05T10:00",
    "2024-3-5",
    "2024",
    "05/03/2024 10:00:00.5",
    "2024-03-05 10:00:00.1234567",
    "0000-01-01",
    "٢٠٢٤-٠٣-٠٥",
]
_EDGE_CASE_DATES = [
    "0001-01-07",
    "1582-10-10",
    "9999-12-31",
    "29/02/2024",
    "2024-03-05T23:59:59.999999",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t\xa0",
    " São  Paulo\n",
    "\u3000ASMA ",
    "asma; Asma,hiv / ,HIV",
    "Óbito",
    "o'k",
    "O\u0301bito",
    "1",
    " 1 ",
    "x" * 3000 + " " * 3000 + "Y ",
]
_IDENTIFIER_NOISE = [None, None, "", " ", "0", "000000000000", " 00 "]


class _RecordGenerator:
    def __init__(self, rows: int):
        self.random, self.rows = random.Random(7), rows

    def either(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.2
    ):
        """Sample a common value, skewed toward the first, or an edge case or null at `edge_case_rate`."""
        if self.random.random() < edge_case_rate:
            return self.random.choice([None, *edge_cases])
        return (
            common_values[0]
            if self.random.random() < 0.35
            else self.random.choice(common_values)
        )

    def day(self, start_date: date, num_days: int) -> date:
        return start_date + timedelta(self.random.randrange(num_days))

    def number(self, prefix: str) -> str | None:
        identifier = self.either(
            [f"{prefix}{n}" for n in range(self.rows)], _IDENTIFIER_NOISE, 0.1
        )
        template = self.random.choice(["{}"] * 8 + [" {}\t", "{} "])
        if identifier and self.random.random() < 0.1:
            identifier = identifier.upper()
        return identifier and template.format(identifier)

    def raw(self, name: str, dtype: pa.DataType):
        if name in dictionary.IDENTIFIERS:
            return (
                self.number("p")
                if name == "nu_notific" or self.random.random() < 0.4
                else None
            )
        if name.startswith(NOTIFICATIONS.date_prefixes):
            date_format = self.random.choice(
                ["%Y-%m-%d", "%d/%m/%Y", "%Y-%m-%dT08:30:00", "%d/%m/%Y 23:59:59"]
            )
            return self.either(
                [self.day(date(2024, 1, 1), 366).strftime(date_format)],
                _BAD_DATES + _EDGE_CASE_DATES,
            )
        if dtype == pa.int32():
            return self.either([16, 17, 59, 60], [-1, 999])
        if dtype == pa.float64():
            return self.either([22.5, 31.0], [float("nan"), float("inf")])
        if name in dictionary.FLAGS:
            is_sparse = name in ("renal", "mae_vac")
            common_values = ["1", "1", "1", "2"] if name == "hospital" else ["2", "1"]
            return self.either(
                common_values,
                [None] * 30 * is_sparse + ["9", "01", " 1", "1.0", ""],
                0.9 if is_sparse else 0.2,
            )
        if name in dictionary.CODE_LABELS:
            return self.either(
                list(dictionary.CODE_LABELS[name])[::-1],
                ["9", "M", "01", " 1", "", "0"],
            )
        if name == "nu_idade_n":
            edge_cases = [
                "+7",
                "007",
                "-1",
                " 42",
                "4.5",
                "1e2",
                "2147483647",
                "2147483648",
                "",
                "42\n",
            ]
            return self.either(["16", "17", "59", "60"], edge_cases)
        if name == "obes_imc":
            return self.either(
                ["35", ".5", "41.", "3.2e1"],
                ["31,5", "1.5d", "NaN", "-nan", "-INF", "."],
            )
        if name in ("pcr_resul", *dictionary.VIRUS_MARKERS):
            return self.either(["1", "2"], [" 1", "9", ""], 0.4)
        return self.plain(name, padded=True)

    def plain(self, name: str, padded: bool):
        if name in ("co_mun_res", "co_mu_inte"):
            return self.either(MUNICIPALITIES, ["999999", "", f" {MUNICIPALITIES[0]} "])
        if name == "co_uni_not":
            return self.either(UNITS, ["1", "", f"{UNITS[1]} "])
        if name.startswith("sg_"):
            return self.either(STATES, [" AA", "aa", ""])
        if name == "tp_idade":
            return self.either(
                ["3", "3", "2", "1"], ["4", "03", "", " 3" if padded else "3.0"]
            )
        return self.either(_EDGE_CASE_TEXTS, [], 0.95 if name.endswith("0") else 0.3)

    def stored(self, name: str, dtype: pa.DataType):
        if dtype == pa.bool_():
            return self.either(
                [True, True, False] if name == "hospital" else [False, True], []
            )
        if name in ("dt_entuti", "dt_saiduti"):
            return self.either(
                [self.day(date(2023, 6, 1), 25)], [date(2021, 1, 1)], 0.05
            )
        if name in dictionary.VACCINE_DOSES:
            return self.either(
                [date(2023, 5, 1), self.day(date(2023, 5, 1), 200)], [], 0.5
            )
        if dtype == pa.date32():
            common_values = [
                date(2023, 9, 3),
                self.day(date(2023, 5, 1), 250),
                self.day(date(2023, 11, 1), 70),
            ]
            return self.either(
                common_values,
                [date(1, 1, 7), date(1582, 10, 10), date(9999, 12, 31)],
                0.1,
            )
        if name in dictionary.CODE_LABELS:
            labels = list(dictionary.CODE_LABELS[name].values())[::-1]
            return self.either(
                labels, ["cura", "O\u0301bito", "Óbito ", "srag por covid-19", ""]
            )
        if name == "nu_notific":
            return (identifier := self.number("p")) and identifier.strip().lower()
        return (
            self.plain(name, padded=False)
            if dtype == pa.string()
            else self.raw(name, dtype)
        )

    def records(self, schema: pa.Schema, generate_value) -> list[dict]:
        """Generate rows in random order, with unique, non-contiguous IDs in the first column."""
        row_ids = self.random.sample(range(3 * self.rows), self.rows)
        id_field, *value_fields = schema
        return [
            {
                id_field.name: row_id,
                **{
                    f.name: generate_value(f.name.lower(), f.type) for f in value_fields
                },
            }
            for row_id in row_ids
        ]

    def message(self, name: str, dtype: pa.DataType):
        if name == "changed_at":
            return datetime(2025, 1, 1) + timedelta(
                hours=72 * self.random.randrange(60)
            )
        if name == "received_at":
            return datetime(2025, 1, 1) + timedelta(
                hours=24 * self.random.randrange(185)
            )
        if name == "tp_oper":
            return self.random.choice(["U", "U", "U", "I", "I", "D", "d", " D"])
        if name == "nu_notific" and self.random.random() < 0.5:
            return f"p{self.random.randrange(60)}"
        return self.raw(name, dtype)

    def municipality(self, index: int, code: str) -> dict:
        return {
            "co_mun": code,
            "nm_mun": f"Town {index % 7}",
            "sg_uf": [*STATES, "DD"][index % 4],
            "co_regiao": None if index == 5 else f"R{index % 3}",
            **{
                f"pop_{b}": self.either([900, 5000, 70], [0], 0.1)
                for b in dictionary.AGE_BANDS
            },
        }

    def unit(self, index: int, code: str) -> dict:
        unit_type = ["geral", "infantil", None][index % 3]
        icu_beds = [2, 0, None, 30][index % 4]
        return {
            "co_uni": code,
            "nm_uni": f"Unit {index}",
            "tp_uni": unit_type,
            "leitos_uti": icu_beds,
        }


def write_data_dir(target_dir: Path, template_dir: str, rows: int) -> str:
    """Write a synthetic data directory with the schemas of `template_dir` and two files per table."""
    generator = _RecordGenerator(rows)
    schemas = {
        name: pq.read_schema(folder.path(template_dir, name)) for name in folder.TABLES
    }
    revisions = generator.records(schemas[folder.REVISIONS], generator.message)
    tables = {
        folder.EXPORT: generator.records(schemas[folder.EXPORT], generator.raw),
        folder.LEGACY_EXPORT: generator.records(
            schemas[folder.LEGACY_EXPORT], generator.raw
        ),
        folder.CASES: generator.records(schemas[folder.CASES], generator.stored),
        folder.REVISIONS: revisions + revisions[::7] + revisions[::21],
        folder.MUNICIPALITIES: [
            generator.municipality(*entry)
            for entry in enumerate([*MUNICIPALITIES, "200000"])
        ],
        folder.UNITS: [generator.unit(*entry) for entry in enumerate(UNITS)],
    }
    for name, records in tables.items():
        path = Path(folder.path(target_dir, name))
        path.mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(records[part::2], schemas[name])
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(target_dir)


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples ordered to match a DDL schema such as `"a int, b string"`."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def write_export(path: Path, records: list[dict]) -> str:
    """Write a raw export with every required column, using null for values the records omit."""
    column_names = dict.fromkeys(
        [*(name for record in records for name in record), *NOTIFICATIONS.required]
    )
    schema = pa.schema(
        (n.upper(), pa.int64() if n == "src_seq" else pa.string()) for n in column_names
    )
    rows = [
        {name.upper(): value for name, value in record.items()} for record in records
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)
