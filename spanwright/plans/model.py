"""The conformed enrollment model over one folder of source extracts.

``EnrollmentModel`` wires the entity builders together lazily: each property
is a DataFrame plan, built once per model and shared by every report and
publish step, so a job that uses the member snapshot several times plans it
from the same definition.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spanwright.plans import entities as E
from spanwright.session import checkpoint_dir
from spanwright.sources.tables import Sources

DEFAULT_DATE = dt.date(2026, 9, 1)


class EnrollmentModel:
    """Conformed tables for one snapshot date.

    ``as_of`` picks source versions; ``now`` is the clock used against the
    language crosswalk; ``row_limit`` caps staged member rows for trial runs.
    """

    def __init__(self, sources: Sources, as_of: dt.date = DEFAULT_DATE,
                 now: dt.date | None = None, row_limit: int = 0):
        self.sources = sources
        self.as_of = as_of
        self.now = now or as_of
        self.row_limit = row_limit

    @classmethod
    def at(cls, spark: SparkSession, location: str, as_of: dt.date = DEFAULT_DATE,
           now: dt.date | None = None, row_limit: int = 0) -> "EnrollmentModel":
        return cls(Sources(spark, location), as_of, now, row_limit)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @cached_property
    def hcp(self) -> DataFrame:
        return E.build_hcp(self.sources.county_xwalk)

    @cached_property
    def staged_members(self) -> DataFrame:
        return E.stage_members(self.sources.member_version, self.as_of)

    @cached_property
    def member(self) -> DataFrame:
        return E.build_member(self.sources.member_version, self.hcp, self.as_of, self.row_limit)

    @cached_property
    def plan_span(self) -> DataFrame:
        return E.build_plan_span(self.sources.plan_selection, self.member)

    @cached_property
    def address(self) -> DataFrame:
        return E.build_address(self.sources.member_address, self.member, self.hcp)

    @cached_property
    def language(self) -> DataFrame:
        return E.build_language(self.sources.member_language, self.member,
                                self.sources.language_xwalk, self.now)

    @cached_property
    def ethnicity(self) -> DataFrame:
        return E.build_ethnicity(self.sources.member_ethnicity, self.member)

    @cached_property
    def identifier(self) -> DataFrame:
        return E.build_identifier(self.sources.member_other_id, self.member)

    @cached_property
    def contact(self) -> DataFrame:
        return E.build_contact(self.sources.member_contact, self.member)

    @cached_property
    def practice_address(self) -> DataFrame:
        return E.build_practice_address(self.sources.member_address)

    @cached_property
    def provider(self) -> DataFrame:
        return E.build_provider(self.sources.member_provider, self.member,
                                self.sources.provider_supplier, self.sources.supplier_location,
                                self.practice_address, self.as_of)

    @cached_property
    def attribute(self) -> DataFrame:
        return E.build_attribute(self.sources.member_udt, self.member)

    @cached_property
    def compliance(self) -> DataFrame:
        return E.build_compliance(self.sources.member_compliance, self.member)

    @cached_property
    def other_insurance(self) -> DataFrame:
        return E.build_other_insurance(self.sources.member_other_insurance, self.member, self.as_of)

    def materialize(self, *names: str) -> "EnrollmentModel":
        """Checkpoint the named tables so every later plan reads them instead of rebuilding.

        The member snapshot feeds every satellite and report; checkpointing it
        once (into the session's shared checkpoint folder) replaces a dozen
        re-computations of the version pick with scans of one member-sized table.
        """
        checkpoint_dir(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    def satellites(self) -> dict[str, DataFrame]:
        """The member satellite tables by conformed table name."""
        return {
            "enrollment_address": self.address,
            "enrollment_language": self.language,
            "enrollment_ethnicity": self.ethnicity,
            "enrollment_identifier": self.identifier,
            "enrollment_contact": self.contact,
            "enrollment_provider": self.provider,
            "enrollment_member_attribute": self.attribute,
            "enrollment_compliance_program": self.compliance,
            "enrollment_other_insurance": self.other_insurance,
        }

    def core(self) -> dict[str, DataFrame]:
        return {
            "enrollment_hcp": self.hcp,
            "enrollment_member": self.member,
            "enrollment_benefit_plan_span": self.plan_span,
        }
