"""Declared schemas of the national treatment database and a lazy table bundle.

Every table is read with its declared schema (no inference); the snapshot loader
rejects files whose columns or types have changed.  The typed view of a table turns each timestamp into its calendar date and strips
trailing blanks from ``nid``; the time of day never matters to any analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "t_paciente": _schema(
        ("nid", S), ("hdd", S), ("sexo", S), ("datanasc", TS), ("idade", I), ("meses", I),
        ("current_age", I), ("codproveniencia", S), ("dataabertura", TS), ("datadiagnostico", TS),
        ("datainiciotarv", TS), ("datasaidatarv", TS), ("codestado", S), ("accessfilepath", S)),
    "t_hdd": _schema(
        ("hdd", S), ("provincia", S), ("distrito", S), ("designacao", S), ("local", S),
        ("accessfilepath", S)),
    "t_tarv": _schema(
        ("idtarv", L), ("nid", S), ("datatarv", TS), ("dataproxima", TS), ("dias", I),
        ("codregime", S), ("tipotarv", S), ("accessfilepath", S)),
    "t_seguimento": _schema(
        ("nid", S), ("dataseguimento", TS), ("dataproximaconsulta", TS), ("estadiooms", S),
        ("gravidez", S), ("accessfilepath", S)),
    "t_resultadoslaboratorio": _schema(
        ("nid", S), ("codexame", S), ("codparametro", S), ("resultado", D), ("dataresultado", TS),
        ("datapedido", TS), ("accessfilepath", S)),
    "t_observacaopaciente": _schema(
        ("nid", S), ("codobservacao", S), ("data", TS), ("valor", D), ("accessfilepath", S)),
    "t_adulto": _schema(
        ("nid", S), ("gravida", I), ("tipoaleitamento", S), ("codestadocivil", S), ("nrfilhos", I),
        ("codnivel", S), ("codprofissao", S), ("accessfilepath", S)),
    "t_gaac": _schema(
        ("numgaac", L), ("hdd", S), ("datainicio", TS), ("datadesintegracao", TS), ("afinidade", S),
        ("accessfilepath", S)),
    "t_gaac_actividades": _schema(
        ("nid", S), ("numgaac", L), ("datainscricao", TS), ("datasaida", TS), ("motivo", S),
        ("accessfilepath", S)),
    "t_buscaactiva": _schema(
        ("nid", S), ("datacomecoufaltar", TS), ("codmotivoabandono", S), ("codreferencia", S),
        ("accessfilepath", S)),
    "t_tratamentoseguimento": _schema(
        ("nid", S), ("codtratamento", S), ("data", TS), ("accessfilepath", S)),
    "mdd_enrolment_extract": _schema(
        ("nid", S), ("hdd", S), ("provincia", S), ("distrito", S), ("designacao", S), ("local", S),
        ("caminho", S), ("datainiciotarv", S), ("maxofdataseguimento", S),
        ("maxofdataproximaconsulta", S), ("maxofdatatarv", S), ("maxofdataproxima", S)),
}

# Main event date of each table: used to quarantine rows dated after a snapshot.
MAIN_DATE: dict[str, str] = {
    "t_tarv": "datatarv",
    "t_seguimento": "dataseguimento",
    "t_resultadoslaboratorio": "dataresultado",
    "t_observacaopaciente": "data",
    "t_tratamentoseguimento": "data",
    "t_gaac_actividades": "datainscricao",
    "t_buscaactiva": "datacomecoufaltar",
}

KEY = ["nid", "accessfilepath"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def typed(df: DataFrame) -> DataFrame:
    """Timestamps become calendar dates and ``nid`` loses trailing blanks."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = c.cast("date")
        elif f.name == "nid":
            c = F.rtrim(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Tables:
    """Lazy bundle of the base tables under one directory.

    ``tables.raw("t_tarv")`` is the file as stored; ``tables.t_tarv`` the typed
    view.  Nothing is read until an action runs on a derived DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return typed(self.raw(name))
        raise AttributeError(name)


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
