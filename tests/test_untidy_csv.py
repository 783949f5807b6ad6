"""CSV files whose headers and types nobody has declared."""

import datetime as dt

from layerline.sources.files import read_untidy_csv


def test_names_are_cleaned_and_types_follow_the_values(spark, scratch):
    # Made up for the test.
    lines = [
        ",ID PACIENTE,Nº REPETIÇÃO,HORA INJEÇÃO (Repouso),DATA,PESO (kg),Code,Mixed,Empty,Text",
        '1,10,2,08:30,2024-01-31,70.5,007,1,,""',
        "2,,1,09:00,2024-02-29,NaN,12,x,,b",
        '3,-5,0,,,1e2,13,2,,"a, ""b"""',
    ]
    with open(f"{scratch}/untidy.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    found = read_untidy_csv(spark, f"{scratch}/untidy.csv")
    assert dict(found.dtypes) == {
        "_c0": "bigint", "ID_PACIENTE": "bigint", "N_num_REPETIÇÃO": "bigint", "HORA_INJEÇÃO_Repouso": "string", "DATA": "date",
        "PESO_kg": "double", "Code": "string", "Mixed": "string", "Empty": "string", "Text": "string",
    }
    rows = found.orderBy("_c0").collect()
    assert tuple(rows[0]) == (1, 10, 2, "08:30", dt.date(2024, 1, 31), 70.5, "007", "1", None, "")
    assert rows[1]["PESO_kg"] != rows[1]["PESO_kg"] and rows[1]["ID_PACIENTE"] is None
    assert tuple(rows[2])[1:] == (-5, 0, None, None, 100.0, "13", "2", None, 'a, "b"')


def test_no_rows_give_text_columns(spark, scratch):
    with open(f"{scratch}/none.csv", "w", encoding="utf-8") as out:
        out.write("A b,C/d\n")
    found = read_untidy_csv(spark, f"{scratch}/none.csv")
    assert found.dtypes == [("A_b", "string"), ("C_d", "string")] and found.count() == 0
