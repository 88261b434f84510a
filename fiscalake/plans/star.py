"""Star schema definition: each mart's build function and input dependencies."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from fiscalake.functions.codes import ACCRUAL, CERTIFYING_DOCUMENTS, SPENDING
from fiscalake.plans import budget, certificates, dimensions, spending

BRIDGE = "certificate_area_bridge"

# Pushdown filters for a staging table, mapping each column to the codes that a plan uses.
Codes = Mapping[str, Sequence[str]]

_CERTIFYING_FILTERS = {"certificado_secuencia": {"cod_doc": CERTIFYING_DOCUMENTS}}
_ACCRUAL_FILTERS = dict.fromkeys(
    ["expediente_secuencia", "expediente_meta"],
    {"ciclo": [SPENDING], "fase": [ACCRUAL]},
)


@dataclass(frozen=True)
class Plan:
    """Specification for building a derived relation.

    Attributes:
        build: Function that builds the relation from its input DataFrames.
        inputs: Names of the input relations, in argument order.
        amount: Main amount column of the result, if any.
        year: Column holding a staged fiscal year, if any. Used to partition the stored mart.
        codes: Pushdown filters per input. They only reduce I/O and must keep every row that `build` uses.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    amount: str | None = None
    year: str | None = None
    codes: Mapping[str, Codes] = field(default_factory=dict)

    def over(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Build the relation lazily from its inputs in `relations`. Only key counts may run eagerly."""
        resolver = Relations(relations)
        return self.build(
            *(resolver.narrowed(name, self.codes.get(name, {})) for name in self.inputs)
        )


def star_schema(institution: str = dimensions.INSTITUTION) -> dict[str, Plan]:
    """Return the seven mart plans by name; `institution` labels the root area. No mart depends on another."""
    return {
        "dm_area": Plan(partial(dimensions.dm_area, institution=institution), ["area"]),
        "dm_fuente": Plan(dimensions.dm_fuente, ["fuente"]),
        "dm_generica": Plan(dimensions.dm_generica, ["clasificador"]),
        "hechos_institucional_consolidados": Plan(
            certificates.hechos_institucional_consolidados,
            ["certificado_secuencia", BRIDGE],
            amount="monto",
            year="anio",
            codes=_CERTIFYING_FILTERS,
        ),
        "dm_certificado": Plan(
            certificates.dm_certificado,
            [
                "certificado_fase",
                "certificado_secuencia",
                "certificado_meta",
                BRIDGE,
                "fuente",
                "clasificador",
                "goals_by_code",
            ],
            amount="monto_clasificador",
            year="ano_eje",
            codes=_CERTIFYING_FILTERS,
        ),
        "dm_expediente": Plan(
            spending.dm_expediente,
            [
                "expediente",
                "expediente_fase",
                "expediente_secuencia",
                "expediente_meta",
                "clasificador",
            ],
            amount="monto_nacional",
            year="ano_eje",
            codes=_ACCRUAL_FILTERS,
        ),
        "hechos_pim": Plan(
            budget.hechos_pim,
            ["vw_pim", "area", "clasificador", "fuente"],
            amount="monto_pim",
        ),
    }


MARTS = star_schema()

# Intermediate relations shared by marts and reports. They are not written to the warehouse.
INTERMEDIATES = {
    BRIDGE: Plan(
        certificates.certificate_area_bridge,
        ["certificado", "vw_certificacion", "memo_requerimiento", "area"],
    ),
    "goals_by_code": Plan(
        dimensions.goals_by_code, ["meta_institucional_siaf", "meta_institucional"]
    ),
}


class Relations(dict[str, DataFrame]):
    """Lazy mapping of names to DataFrames. Marts and intermediates missing from `sources` are built on demand."""

    def __init__(self, sources: Mapping[str, DataFrame] | None = None):
        super().__init__()
        self._given = {} if sources is None else sources
        self._resolved: dict[str, DataFrame] = {}

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = self.resolve(name)
        return self._resolved[name]

    def resolve(self, name: str) -> DataFrame:
        """Look up a relation or build it from its plan. Called on first access."""
        with suppress(KeyError):
            return self._given[name]
        return {**INTERMEDIATES, **MARTS}[name].over(self)

    def narrowed(self, name: str, filters: Codes) -> DataFrame:
        """Return a relation with `filters` pushed down if its source supports it, otherwise unfiltered."""
        if filters and name not in self and isinstance(self._given, Relations):
            return self._given.narrowed(name, filters)
        return self[name]

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested relations, keyed by name."""
        return {name: self[name] for name in names}

    def names(self) -> set[str]:
        """Return the names of all source, intermediate and mart relations."""
        return {*self._given, *INTERMEDIATES, *MARTS}
