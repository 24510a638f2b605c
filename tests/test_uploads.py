"""Merging CSV uploads whose headers differ, by column name."""

from __future__ import annotations

from shoplake.schema import SHOPPERS
from shoplake.sources.uploads import read_csv_uploads


def test_headers_in_any_order_and_missing_columns(spark, tmp_path):
    folder = tmp_path / "customer_data"
    folder.mkdir()
    # Made-up customer rows for the test.
    (folder / "a.csv").write_text(
        "customer_id,email,first_name,last_name,contact_number,card_number,upload_file,uploaded_at\n"
        '1,a@b.com,Ann,Lee,044-07700000001,0123456789012345,a.csv,2024-01-01 06:00:00\n'
        '2,"x,y@b.com"," Bo ","O""Neil","",9.94E+15,a.csv,2024-01-01 06:00:00\n')
    (folder / "b.csv").write_text(
        "uploaded_at,upload_file,card_number,contact_number,last_name,first_name,email,customer_id\n"
        '2024-02-01 06:00:00,b.csv,1111222233334444,044-07700000003,"Multi\nLine",Cy,c@d.com,3\n')
    (folder / "c.csv").write_text(
        "customer_id,email,first_name,last_name,contact_number,upload_file,uploaded_at\n"
        "4,,Di,Ng,044-07700000004,c.csv,2024-03-01 06:00:00\n")
    (folder / "notes.txt").write_text("not an upload\n")
    df = read_csv_uploads(spark, str(folder), SHOPPERS)
    rows = {r["customer_id"]: r for r in df.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["card_number"] == "0123456789012345"
    assert rows[2]["email"] == "x,y@b.com" and rows[2]["first_name"] == " Bo "
    assert rows[2]["last_name"] == "O\"Neil" and rows[2]["contact_number"] == ""
    assert rows[2]["card_number"] == "9.94E+15"
    assert rows[3]["last_name"] == "Multi\nLine" and rows[3]["email"] == "c@d.com"
    assert rows[4]["card_number"] is None and rows[4]["email"] is None
    assert str(rows[4]["uploaded_at"]) == "2024-03-01 06:00:00"
    assert df.schema.simpleString().startswith(
        "struct<customer_id:bigint,email:string,first_name:string")
