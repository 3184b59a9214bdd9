"""Plain-Python decoding of survey payloads, used as a brute-force reference.

Each payload is decoded one at a time with ``gzip`` and ``json``;
the test compares these rows with the Spark jobs.
"""

from __future__ import annotations

import gzip
import json
import re

import pyarrow.parquet as pq

SENTINELS = {"-", "...", "X", "x", "C", ""}
SEX = {"4": "Masculino", "5": "Feminino"}


def payloads(base_dir: str) -> list[dict]:
    out = []
    for r in pq.read_table(f"{base_dir}/survey_payloads.parquet").to_pylist():
        body = r["body"]
        if body[:2] == b"\x1f\x8b":
            body = gzip.decompress(body)
        r["rows"] = json.loads(body.decode("utf-8"))
        out.append(r)
    return out


# What each header description of the supplied payloads stands for; other dimensions have no role.
ROLE_OF = {
    "Valor": "valor",
    "Unidade da Federação (Código)": "uf_cod",
    "Unidade da Federação": "uf_nome",
    "Grande Região (Código)": "regiao_cod",
    "Grande Região": "regiao_nome",
    "Trimestre (Código)": "periodo",
    "Ano (Código)": "periodo",
    "Sexo (Código)": "sexo_cod",
    "Sexo": "sexo_nome",
    "Variável (Código)": "variavel_cod",
    "Variável": "variavel_nome",
    "Nível de instrução (Código)": "instrucao_cod",
    "Nível de instrução": "instrucao_nome",
}


def roles(header: dict) -> dict[str, str]:
    return {ROLE_OF[text]: key for key, text in header.items() if text in ROLE_OF}


def number(text, comma=True):
    if text is None:
        return None
    t = text.strip()
    if t in SENTINELS:
        return None
    if comma:
        t = t.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    return float(t)


def to_int(text):
    try:
        return int(text.strip()) if text is not None else None
    except ValueError:
        return None


def survey_rows(base_dir: str) -> list[tuple]:
    out = []
    for p in payloads(base_dir):
        if not p["file_name"].startswith("pnad_"):
            continue
        r = roles(p["rows"][0])
        for pos, cell in enumerate(p["rows"][1:], start=1):
            def get(role, cell=cell, r=r):
                return cell.get(r[role]) if role in r else None

            out.append((
                p["payload_id"], pos, p["tabela_id"], to_int(get("uf_cod")), get("uf_nome"),
                to_int(get("regiao_cod")), get("regiao_nome"), to_int(get("periodo")), get("sexo_cod"),
                SEX.get(get("sexo_cod")), get("variavel_cod"), get("instrucao_cod"), number(get("valor")),
            ))
    return out


def census_rows(base_dir: str, tables: list[str]) -> list[tuple]:
    """Cells of 2022 by sex: a table's states if it has any, else the country."""
    census = [p for p in payloads(base_dir) if p["tabela_id"] in tables]
    with_states = {p["tabela_id"] for p in census for cell in p["rows"][1:] if cell.get("NC") == "3"}
    out = []
    for p in census:
        header, *cells = p["rows"]
        r = roles(header)
        names = {key: text for key, text in header.items() if re.fullmatch(r"D\d+N", key)}
        own = sorted((text, key) for key, text in names.items() if not {key, key[:-1] + "C"} & set(r.values()))
        for cell in cells:
            get = lambda role: cell.get(r.get(role))
            if cell.get("NC") != ("3" if p["tabela_id"] in with_states else "1") or get("sexo_cod") not in SEX or to_int(get("periodo")) != 2022:
                continue
            classes = tuple((text, cell.get(key[:-1] + "C"), cell.get(key)) for text, key in own)
            out.append((
                p["tabela_id"], to_int(get("uf_cod")), get("uf_nome"), 2022, SEX[get("sexo_cod")], get("variavel_cod"),
                get("variavel_nome"), cell.get("MN"), classes, number(get("valor")),
            ))
    return out
