"""Helpers for building test input tables. All ads, IDs and malformed records are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dealcast.sources import schemas

TEXTS = (
    None,
    "",
    "  ",
    "NA",
    "-",
    "!!!",
    "Новый диван, 2 шт. и стол",
    "ОЧЕНЬ ХОРОШЕЕ СОСТОЯНИЕ",
    "в отличном состоянии\r\nцена 3.14\tторг\rда\n",
    ' кавычки "внутри", слэш \\ и \\" в конце\\',
    "но́вый и новый диван 😀 ½ м²",
    "д'ор из-за lot_42 XW4614 диваны диваны диваны",
    "#первый, второй\u0085третий",
    "стол, " * 5000,
)
PRICES = (
    None,
    nan,
    inf,
    -inf,
    -1.0,
    0.0,
    1.0,
    0.1,
    150.0,
    150.0,
    150.0,
    990.0,
    10000.0,
    12500.5,
    19999.0,
    5.5e10,
)

MALFORMED_RECORDS = {
    "ads": (
        "",
        ",".join(schemas.AD.names),
        "a,b",
        "a" + "," * 15,
        "," * 14,
        '"NA"' + "," * 14,
        "a" + "," * 14,
        'a,b"c' + "," * 13,
        'a,"b"c' + "," * 13,
        'a,"open' + "," * 13,
        "a,line\nbreak" + "," * 13,
        "a" + "," * 14 + "\n",
        *(
            "007" + "," * 11 + f"{price},1,2017-03-01,Shop"
            for price in ("1e5", "1.", ".5", " 1", "+1", "NaN", "-0.50", "١")
        ),
        *(
            "a" + "," * 11 + f"1,{number},2017-03-01,"
            for number in ("2147483648", "-2147483648", "2.5", "007", '"1\n"')
        ),
        *(
            "a" + "," * 11 + f"1,1,{day},"
            for day in (
                "2017-02-30",
                "2017-3-1",
                "2017-03-01 ",
                "0000-01-01",
                "2016-02-29",
            )
        ),
    ),
    "periods": (
        "",
        ",".join(schemas.PERIOD.names),
        '"item_id",activation_date,date_from,"date_to"',
        ",,,",
        "a,NA,2017-03-01,2017-03-01",
        '"a,""b""",,"2017-03-01",2017-03-02',
        "a,2017-03-02,2017-03-01,2017-03-05",
        "a,,2017-03-05,2017-03-01",
        "a,,2017-03-01,",
        ",,2017-13-01,",
        "a,,2017-03-01",
        "a,,2017-03-01,2017-03-02,",
        ' "a",,2017-03-01,2017-03-02',
    ),
}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in schemas.TABLES
    }


def _random_date(rng: random.Random) -> date:
    return date(2016, 12, 20) + timedelta(rng.randrange(90))


def _generate_ad(rng: random.Random, item_id: int) -> dict:
    category = rng.choice(
        (
            None,
            "Диваны",
            "Диваны",
            "Диваны",
            "диваны ",
            "Столы",
            "Одна цена",
            "Без цены",
        )
    )
    return {
        "item_id": f"{item_id:03d}",
        "user_id": "shop" if rng.random() < 1 / 3 else f"u{rng.randrange(60)}",
        "region": rng.choice((None, "Север", "СЕВЕР", "Юг", "Юг", "", "😀", "￠")),
        "city": rng.choice(
            (None, "Город", "Город ", "Ёлки", "Яр", f"Село {item_id % 7}")
        ),
        "parent_category_name": rng.choice((None, "Дом", "Дом", "Сад")),
        "category_name": category,
        "param_1": rng.choice((None, "", "a")),
        "param_2": rng.choice((None, "b")),
        "param_3": None,
        "title": rng.choice(TEXTS[:-1]),
        "description": TEXTS[-1] if item_id == 7 else rng.choice(TEXTS[:-1]),
        "price": {"Одна цена": 0.1, "Без цены": None}.get(
            category, rng.choice((*PRICES, *(rng.uniform(1, 9e4),) * 9))
        ),
        "item_seq_number": rng.choice((None, 1, 2, *(rng.randrange(500),) * 5)),
        "activation_date": _random_date(rng),
        "user_type": rng.choice((None, "Private", "Company", "Company", "Shop")),
        "image": rng.choice((None, "1e10")),
        "image_top_1": rng.choice((None, nan, 17.0)),
        "deal_probability": rng.choice((0.0, 0.0, 0.0, 0.5, 1.0, rng.random())),
    }


def _generate_active_ads(rng: random.Random, item_ids: range) -> list[dict]:
    rows = []
    for i in range(200):
        ad = _generate_ad(
            rng, 200 if rng.random() < 1 / 3 else rng.choice(item_ids)
        ) | {"line_no": 3 * i}
        ad |= {
            name: None for name in ("user_id", "activation_date") if rng.random() < 0.1
        }
        rows += [ad] * rng.choice((1, 1, 1, 3))
    return rng.sample(rows, len(rows))


def _generate_periods(rng: random.Random, ads: list[dict]) -> list[dict]:
    periods = []
    for _ in range(250):
        ad = rng.choice(ads)
        start = _random_date(rng)
        period = {
            "item_id": "unknown" if rng.random() < 0.05 else ad["item_id"],
            "activation_date": rng.choice(
                (
                    None,
                    ad["activation_date"],
                    start,
                    start - timedelta(rng.randrange(9)),
                )
            ),
            "date_from": None if rng.random() < 0.04 else start,
            "date_to": (
                None
                if rng.random() < 0.04
                else start + timedelta(rng.randrange(-2, 20))
            ),
        }
        periods += [period] * rng.choice((1, 1, 1, 1, 4))
    return rng.sample(periods, len(periods))


def _to_csv_record(row: dict, columns: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[column] for column in columns)
    return buffer.getvalue().removesuffix("\r\n")


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small marketplace dataset with nulls, duplicates, invalid values and malformed records.

    Keys are skewed: one seller has about a third of the ads, and one ad has about a third of the active-ad rows.
    """
    rng = random.Random(seed)
    train = [_generate_ad(rng, item_id) for item_id in range(150)]
    test = [_generate_ad(rng, item_id) for item_id in range(145, 190)]
    test[-1] |= {
        "category_name": "Новинка",
        "city": "Новый город",
        "user_type": "Agency",
        "price": 5.0,
    }
    train_active = _generate_active_ads(rng, range(140, 330))
    test_active = _generate_active_ads(rng, range(300, 450))
    periods = _generate_periods(rng, train_active)

    records = [
        (feed, text) for feed, texts in MALFORMED_RECORDS.items() for text in texts
    ]
    records += [("ads", _to_csv_record(ad, schemas.AD.names)) for ad in train[:60]]
    records += [
        ("periods", _to_csv_record(period, schemas.PERIOD.names))
        for period in periods[:60]
    ]
    scores = [
        {"item_id": f"{item_id:03d}", "model": model, "deal_probability": score}
        for item_id in range(200)
        for model in ("periods", "activation_date", "tabular", "nlp", "NLP")
        if (
            score := rng.choice(
                (
                    "absent",
                    None,
                    nan,
                    inf,
                    -0.2,
                    1.3,
                    0.5,
                    0.5,
                    rng.random(),
                    rng.random(),
                )
            )
        )
        != "absent"
    ]
    scores += [
        {
            "item_id": train[0]["item_id"],
            "model": "one hit",
            "deal_probability": train[0]["deal_probability"],
        }
    ]
    trials = [
        {
            "search_id": search_id,
            "scoring": scoring,
            "candidate": name,
            "cv_score": rng.choice((None, nan, -inf, 0.0, 0.1, 0.1, 0.3)),
        }
        for search_id, scoring in enumerate(
            ("r2", "mean_squared_error", "neg_mean_absolute_error", "house_gain")
        )
        for name in (
            "A(x)",
            "A(y(1))",
            "a(x)",
            "B",
            "B()",
            " B(z)",
            "(x)",
            "C(1)",
            "C(2)",
        )
    ]
    word_forms = [("диваны", "диван", 0.5)] * 2 + [
        ("диваны", "дива", 0.6),
        ("дива", "див", 1.0),
        ("стол", "я", 0.5),
        ("стол", "а", 0.5),
    ]
    translations = [
        ("Север", "region", "North"),
        ("Дом", "term", "house"),
        ("Диваны", "category_name", "Sofas"),
        ("стол", "term", "table"),
    ]
    pos_tags = [
        ("новый", "ADJ"),
        ("новый", "ADJ"),
        ("хорошее", "ADJ"),
        ("дива", "NOUN"),
        ("диван", "NOUN"),
    ]
    entities = [
        ("а а а", "ORG"),
        ("а", "PER"),
        ("новый диван", "ORG"),
        ("диван 2 шт", "LOC"),
        ("шт и", "LOC"),
    ] * 2
    return {
        "ads_train": train,
        "ads_test": test,
        "ads_train_active": train_active,
        "ads_test_active": test_active,
        "periods_train": periods,
        "periods_test": _generate_periods(rng, test_active + train_active[:20]),
        "csv_records": [
            {"record_no": i, "feed": feed, "csv_text": text}
            for i, (feed, text) in enumerate(records)
        ],
        "base_scores": scores + scores[::7],
        "search_trials": trials + trials[::3],
        "word_forms": [
            dict(zip(("form", "lemma", "score"), row, strict=True))
            for row in word_forms
        ],
        "translations": [
            dict(zip(("phrase", "kind", "english"), row, strict=True))
            for row in translations
        ],
        "stop_words": [{"word": word} for word in ("и", "и", "в", "да", "из-за")],
        "word_classes": [{"lemma": lemma, "pos": pos} for lemma, pos in pos_tags],
        "entity_names": [{"name": name, "kind": kind} for name, kind in entities],
    }
