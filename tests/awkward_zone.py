"""A landing zone with one example of each edge case. All file contents and corruptions are synthetic."""

import io
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EXPECTED_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "delivery_id": pa.int64(),
        "source": pa.string(),
        "kind": pa.string(),
        "member_tokens": pa.list_(pa.string()),
        "prepared_relative_path": pa.string(),
        "output_filename": pa.string(),
    }
)

PRICES = '\ufeffEstado - Sigla;Municipio;Revenda;Lote Id\r\nAA; São João ;"A;""B"""\r\n\r\nBB\r\n;;;x;beyond\r\n'.encode()
DECLARATIONS = (
    "Período;Vendedor;UF Destino\n 2023/02 ;Açúcar;AA\n2022/11;;\n \n".encode("latin-1")
)
SALES = b"ANO;UF;VENDAS;Member\n2023;AA; ;m\n+2021;AA;1\n20x2;BB;1"


def build_zip(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_expected_file(path: str, source: str = "precos_2023_1", **overrides) -> dict:
    """Build an ``expected_files`` row, taking the delivery id from the path's folder (``d1``, ``d2``, ...)."""
    kind = "zip" if path.lower().endswith(".zip") else "csv"
    defaults = {
        "member_tokens": [],
        "prepared_relative_path": None,
        "output_filename": None,
    }
    return (
        {
            "relative_path": path,
            "delivery_id": int(path.split("/")[0][1:]),
            "source": source,
            "kind": kind,
        }
        | defaults
        | overrides
    )


def write_edge_case_landing_zone(folder: Path) -> str:
    """Write ``expected_files`` and ``landing_files`` to ``folder`` and return its path."""
    bad_checksum = build_zip(
        [("good.csv", DECLARATIONS), ("bad.csv", b"a;b\nMARK")], zipfile.ZIP_STORED
    ).replace(b"MARK", b"mark")
    multi_block_csv = "Municipio;ANO\n" + "".join(
        f"{'çã' * 400};{1900 + n % 300}\n" for n in range(2000)
    )
    single_member = {
        "member_tokens": ["GOOD", None],
        "output_filename": "declarado.csv",
        "prepared_relative_path": "logistica/x",
    }
    files = [
        (
            make_expected_file("d1/p.zip"),
            build_zip(
                [
                    ("x\\A.CSV", PRICES),
                    ("b.csv", b"Bandeira"),
                    ("old.csv/", b""),
                    ("c.txt", b"?"),
                ]
            ),
        ),
        (
            make_expected_file("d1/big.ZIP", "precos_2023_2", output_filename=""),
            build_zip([("big.csv", multi_block_csv.encode()), ("empty.csv", b"")]),
        ),
        (
            make_expected_file("d1/mixed.zip", "precos_2024_1"),
            build_zip([("m.csv", "Período;Municipio\n".encode() + b"2023/01;\xe3o\n")]),
        ),
        (make_expected_file("d1/l.zip", "logistica", **single_member), bad_checksum),
        (make_expected_file("d1/v.csv", "vendas_etanol"), SALES),
        (make_expected_file("d2/v.csv", "vendas_etanol"), b"UF;uf;Novo"),
        (make_expected_file("d20/v.csv", "vendas_etanol"), b"VENDAS;Outro\n1;2\n"),
        (
            make_expected_file("d20/c.txt", "Cadastro / 1"),
            b"CNPJ,UF,Lote Id,Arquivo Origem\n1,2\n",
        ),
        (make_expected_file("d3/cut.zip"), build_zip([("a.csv", PRICES)])[:60]),
        (
            make_expected_file("d3/fine.zip", "precos_2023_2"),
            build_zip([("a.csv", PRICES)]),
        ),
        (make_expected_file("d4/crc.zip"), bad_checksum),
        (make_expected_file("d5/none.zip"), build_zip([])),
        (
            make_expected_file("d6/two.zip", "logistica", **single_member),
            build_zip([("good1.csv", b"a"), ("good2.csv", b"b")]),
        ),
        (
            make_expected_file("d7/same.zip"),
            build_zip([("a.csv", b"first\n1"), ("a.csv", b"last|one\n1\n2")]),
        ),
        (make_expected_file("d8/empty.csv", "vendas_etanol"), b""),
        (make_expected_file("d9/unreadable.zip"), None),
    ]
    json_documents = [
        b'{"data": [{"b": 1, "\\u00e9": 2, "B": {"x": 1}}], "a": 1, "a": 2}',
        b'\xef\xbb\xbf{"data": {}}',
        b'{"data": [1]}',
    ]
    json_documents += [
        b"[]",
        b" 1e3 ",
        b"null",
        b"true",
        b'"x"',
        b"",
        b"{'a': 1}",
        b"{} {}",
        b"NaN",
        b'"\xff"',
    ]
    contents = {
        expected_file["relative_path"]: content for expected_file, content in files
    }
    contents |= {
        f"d1/{index}.Json": document for index, document in enumerate(json_documents)
    }
    contents |= {
        "d1/.gitkeep": b"",
        "d1/_loose.csv": b"a\tb,c\t\n\n",
        "d10/V.CSV": SALES,
    }
    landing_files = [
        {"relative_path": path, "is_dir": False, "content": content}
        for path, content in contents.items()
    ]
    landing_files.append(
        {"relative_path": "d11/v.csv", "is_dir": True, "content": None}
    )
    expected_files = [expected_file for expected_file, _ in files] + [
        make_expected_file("d10/v.csv", "vendas_etanol"),
        make_expected_file("d11/v.csv", "vendas_etanol"),
    ]
    pq.write_table(
        pa.Table.from_pylist(expected_files, EXPECTED_SCHEMA),
        folder / "expected_files.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(landing_files), folder / "landing_files.parquet"
    )
    return str(folder)
