"""Schema definitions for the mart tables and raw inputs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONTH = "ano_mes"
GROUP_NAME = "nome_grupo_economico"
SERVICE_ACRONYM = "sigla_servico"
INDICATOR_NAME = "nome_indicador"
VALUE = "valor"
MONTH_START_DATE = "data_completa"
SERVICE_NAME = "nome_servico"

FACT_ID = "id_fato"
MONTH_ID = "id_tempo"
GROUP_ID = "id_grupo_economico"
SERVICE_ID = "id_servico"
INDICATOR_ID = "id_indicador"

NATURAL_KEY = (MONTH, GROUP_NAME, SERVICE_ACRONYM, INDICATOR_NAME)
FACT_KEY = (MONTH_ID, GROUP_ID, SERVICE_ID, INDICATOR_ID)
SERIES_KEY = (GROUP_ID, SERVICE_ID, INDICATOR_ID)

# Key order for sort-based aggregation, which is fastest with a high-cardinality leading column.
NATURAL_KEY_BY_GROUP = (GROUP_NAME, INDICATOR_NAME, SERVICE_ACRONYM, MONTH)

VALUE_TYPE = DecimalType(15, 4)
MAX_NAME_LENGTH = 255
MAX_ACRONYM_LENGTH = 10


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length in code points."""

    name: str
    type: DataType
    description: str = ""
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the ID column."""

    name: str
    description: str
    fields: tuple[Field, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose first unique key is the natural key used for lookups.

    ``bounded`` means its size does not scale with data volume, so it is always safe to broadcast.
    """

    bounded: bool = False

    @property
    def key(self) -> str:
        return self.unique_keys[0][0]


# Bounded by the calendar: there are fewer than 120,000 valid YYYY-MM values.
DIM_MONTH = Dimension(
    "dim_tempo",
    "The months for which a value has been reported.",
    (
        Field(
            MONTH_ID,
            LongType(),
            "Surrogate key of the month; says nothing about its order.",
        ),
        Field(MONTH_START_DATE, DateType(), "First day of the month."),
        Field(MONTH, StringType(), "The month as YYYY-MM.", max_length=7),
    ),
    unique_keys=((MONTH,), (MONTH_START_DATE,)),
    bounded=True,
)

DIM_GROUP = Dimension(
    "dim_grupo_economico",
    "The company groups that report indicators.",
    (
        Field(GROUP_ID, LongType(), "Surrogate key of the company group."),
        Field(
            GROUP_NAME,
            StringType(),
            "Name of the group, without footnote markers.",
            MAX_NAME_LENGTH,
        ),
    ),
    unique_keys=((GROUP_NAME,),),
)

# Bounded by the manually maintained service catalog: only services listed there are loaded.
DIM_SERVICE = Dimension(
    "dim_servico",
    "The telecom services that indicators are reported for.",
    (
        Field(SERVICE_ID, LongType(), "Surrogate key of the service."),
        Field(SERVICE_NAME, StringType(), "Full name of the service.", MAX_NAME_LENGTH),
        Field(
            SERVICE_ACRONYM,
            StringType(),
            "Acronym that starts its file names.",
            MAX_ACRONYM_LENGTH,
        ),
    ),
    unique_keys=((SERVICE_ACRONYM,), (SERVICE_NAME,)),
    bounded=True,
)

DIM_INDICATOR = Dimension(
    "dim_indicador",
    "The quantities that groups report.",
    (
        Field(INDICATOR_ID, LongType(), "Surrogate key of the indicator."),
        Field(
            INDICATOR_NAME,
            StringType(),
            "Name of the indicator, exactly as sent.",
            MAX_NAME_LENGTH,
        ),
    ),
    unique_keys=((INDICATOR_NAME,),),
)

FACT_TABLE = Table(
    "fact_indicador_desempenho",
    "One reported value per month, group, service and indicator.",
    (
        Field(
            FACT_ID,
            LongType(),
            "Surrogate key of the fact; later loads get higher ids.",
        ),
        Field(MONTH_ID, LongType(), "The month reported on, in dim_tempo."),
        Field(GROUP_ID, LongType(), "The reporting group, in dim_grupo_economico."),
        Field(SERVICE_ID, LongType(), "The service reported on, in dim_servico."),
        Field(INDICATOR_ID, LongType(), "The quantity reported, in dim_indicador."),
        Field(
            VALUE,
            VALUE_TYPE,
            "The reported value, to four decimal places.",
            required=False,
        ),
    ),
    unique_keys=(FACT_KEY,),
)

DIMENSIONS = (DIM_MONTH, DIM_GROUP, DIM_SERVICE, DIM_INDICATOR)
MART_TABLES = (*DIMENSIONS, FACT_TABLE)

SERVICE_CATALOG = Table(
    "service_catalog",
    "The services that may be loaded, and how many preamble rows their sheets have.",
    (
        Field(SERVICE_ACRONYM, StringType()),
        Field(SERVICE_NAME, StringType()),
        Field("skiprows", IntegerType()),
    ),
)

_FILE_METADATA_FIELDS = (
    Field("folder", StringType()),
    Field("file_name", StringType()),
    Field("sent_at", TimestampNTZType()),
)

WORKBOOKS = Table(
    "workbooks",
    "Spreadsheet files as found in drop folders.",
    (
        Field("workbook_id", LongType()),
        *_FILE_METADATA_FIELDS,
        Field("content", BinaryType()),
    ),
)

SHEET_FILES = Table(
    "sheet_files",
    "Spreadsheets that were received as text exports.",
    (Field("file_id", LongType()), *_FILE_METADATA_FIELDS),
)

SHEET_ROWS = Table(
    "sheet_rows",
    "The rows of the text exports, preamble and header included.",
    (
        Field("file_id", LongType()),
        Field("source_row", IntegerType()),
        Field("cells", ArrayType(StringType()), required=False),
    ),
)

READINGS = Table(
    "readings",
    "Unpivoted values waiting to be loaded, in batches.",
    (
        Field("reading_id", LongType()),
        Field("batch_id", LongType()),
        Field("sent_at", TimestampNTZType()),
        Field(SERVICE_ACRONYM, StringType(), max_length=MAX_ACRONYM_LENGTH),
        Field(GROUP_NAME, StringType(), max_length=MAX_NAME_LENGTH),
        Field(INDICATOR_NAME, StringType(), max_length=MAX_NAME_LENGTH),
        Field(MONTH, StringType()),
        Field(VALUE, StringType(), required=False),
    ),
)

PENDING_FACTS = Table(
    "pending_facts",
    "Fact rows submitted for insertion, with their dimension ids already resolved.",
    (
        Field("entry_id", LongType()),
        Field("submission_id", LongType()),
        *(Field(name, LongType()) for name in FACT_KEY),
        Field(VALUE, StringType(), required=False),
    ),
)

REMOVAL_REQUESTS = Table(
    "removal_requests",
    "Requests to delete a dimension member.",
    (
        Field("request_id", LongType()),
        Field("dim_name", StringType()),
        Field("natural_key", StringType()),
    ),
)
