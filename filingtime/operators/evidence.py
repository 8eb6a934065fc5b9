"""Combine all evidence for a snapshot, computing shared intermediate results only once."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from filingtime.operators import bootstrap, correction, inference, resolution
from filingtime.operators.facts import build_filing_facts
from filingtime.sources.scratch import materialize


@dataclass(frozen=True)
class Evidence:
    """Inputs to timestamp resolution: a snapshot, the previous release and the two evidence logs.

    The wide snapshot is shuffled once, in ``corrected``. All upstream steps use narrow tables
    with one row per filing (``facts``), per live clock observation (``sightings``) or per version (``rules``).
    """

    raw: DataFrame
    prior: DataFrame
    live: DataFrame
    headers: DataFrame

    @cached_property
    def facts(self) -> DataFrame:
        """The output of ``build_filing_facts`` for all four sources, with the bootstrap applied."""
        facts = bootstrap.with_bootstrap(
            build_filing_facts(self.raw, self.prior, self.live, self.headers)
        )
        return materialize(facts.drop("cik", "cross_pair", "snapshot_pair"), "facts")

    @cached_property
    def sightings(self) -> DataFrame:
        """Live clock observations joined to their filing's facts."""
        return materialize(inference.sightings(self.live, self.facts), "sightings")

    @cached_property
    def rules(self) -> DataFrame:
        """The time zone of each live document version for which one can be inferred."""
        return materialize(inference.version_rules(self.sightings), "rules")

    @cached_property
    def weighed(self) -> DataFrame:
        """The timestamp proposed for each filing by the time zone rules, and whether it is vetoed."""
        # Drop source_url: taking the min of a string would force a sort aggregate instead of a hash aggregate.
        return materialize(
            inference.evaluate_proposals(self.proposals()).drop("source_url"),
            "inferences",
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """One timestamp and provenance label per resolved filing."""
        return resolution.resolve_filings(self.facts, self.weighed)

    def proposals(self) -> DataFrame:
        """Return the proposed timestamp for each live observation whose version has a time zone rule."""
        return inference.proposals(self.sightings, self.rules)

    def corrected(self) -> DataFrame:
        """Return the snapshot rows with corrected timestamps and status columns."""
        return correction.correct_filings(self.raw, self.resolved, self.facts)

    def coverage(self) -> DataFrame:
        """Count rows with a resolved timestamp before and after applying live and header evidence."""
        bootstrapped = self.facts.filter("bootstrap_instant IS NOT NULL")
        return resolution.coverage(
            self.raw, {"bootstrap": bootstrapped, "final": self.resolved}
        )

    def diagnostics(self) -> dict[str, DataFrame]:
        """Return the diagnostic tables for a candidate release, keyed by name."""
        rejected = self.facts.filter("rejected")
        return {
            "coverage": self.coverage(),
            "rejections": bootstrap.rejections(rejected),
            "rejected_priors": bootstrap.rejected_priors(rejected, self.prior),
            "disagreements": resolution.disagreements(self.facts, self.headers),
            "version_rules": self.rules,
            "version_evidence": inference.version_evidence(
                self.sightings, self.rules, self.headers
            ),
            "vetoes": inference.vetoes(self.weighed),
        }
