"""Declaration archives made up for the tests.

Invented names and amounts in the declaration layout, with the odd cases a
reader must handle: CRLF line ends, a quoted ';', a nested upper-case
member, two CSVs in one archive, an archive without CSV, a deliberately
truncated archive, a loose file and a member with a bad header.
"""

import datetime
import io
import zipfile

from spendlens.schema import ARCHIVES_SCHEMA

PREAMBLE = "Exercício: 2024\nEscopo: Capitais\nTabela: Despesas por Função\n"
HEADER = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Valor\n"


def csv_bytes(body: str, header: str = HEADER, crlf: bool = False) -> bytes:
    text = PREAMBLE + header + body
    if crlf:
        text = text.replace("\n", "\r\n")
    return text.encode("iso-8859-1")


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def archive_table(spark, files: dict[str, bytes]):
    when = datetime.datetime(2024, 1, 1)
    rows = [(path, when + datetime.timedelta(days=i), len(data), data) for i, (path, data) in enumerate(files.items())]
    return spark.createDataFrame(rows, ARCHIVES_SCHEMA)


ROW_A = 'Prefeitura Municipal de Água - AA;111;AA;1.000;"Despesas Pagas";"10 - Saúde";1.234,56\n'
ROW_B = '"Prefeitura Municipal de Ponto; Vírgula";222;BB;2000;"Despesas Empenhadas";"10.301 - Atenção";-3,5\n'
ROW_EMPTY_FIELDS = "Prefeitura Municipal de Água - AA;;AA;;\"Despesas Pagas\";;n/d\n"
REORDERED_HEADER = "Cod.IBGE;Instituição;UF;População;Coluna;Identificador da Conta;Conta;Valor\n"
REORDERED_ROW = '333;Prefeitura Municipal de Ordem - CC;CC;3.000;"Despesas Pagas";X1;"12 - Educação";10,00\n'


def odd_archive_files() -> dict[str, bytes]:
    """Path -> bytes of the odd-case archive folder."""
    good = zip_bytes({"a.csv": csv_bytes(ROW_A + ROW_B + "\n", crlf=True)})
    nested = zip_bytes({"dados/B.CSV": csv_bytes(ROW_EMPTY_FIELDS), "leia.txt": b"x"})
    two = zip_bytes({"one.csv": csv_bytes(ROW_A), "two.csv": csv_bytes(REORDERED_ROW, REORDERED_HEADER)})
    bad_header = zip_bytes({"bad.csv": csv_bytes(ROW_A, "Instituição;UF;Coluna;Conta;Valor\n"), "ok.csv": csv_bytes(ROW_B)})
    return {
        "raw/2020/good.zip": good,
        "raw/2021/nested.zip": nested,
        "raw/2022/two.zip": two,
        "raw/2023/none.zip": zip_bytes({"readme.txt": b"nothing"}),
        "raw/2023/broken.zip": good[: len(good) // 2],
        "raw/2024/header.zip": bad_header,
        "raw/notes.txt": b"loose",
    }
