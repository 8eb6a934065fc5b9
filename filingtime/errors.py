"""Errors that jobs raise on purpose. An output that exists already raises ``FileExistsError``."""


class JobError(Exception):
    """A job aborted because continuing would produce an incorrect or misleading result."""


class InputError(JobError, ValueError):
    """An input table or setting is invalid for the job."""


class ResumeError(JobError):
    """An interrupted run cannot be resumed because its inputs or settings have changed."""


class VerificationError(JobError):
    """Stored data does not match what was written, recorded or audited."""


class CandidateRejectedError(InputError):
    """A candidate cannot be promoted to the current release."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"Candidate refused ({reason}): {detail}")
        self.reason = reason


class BundleVerificationError(VerificationError):
    """A bundle does not match its manifest. ``statuses`` maps each table to its verification status."""

    def __init__(self, bundle: str, statuses: dict[str, str]):
        super().__init__(f"Nothing restored from {bundle}: {statuses}")
        self.statuses = statuses
