"""Settings shared by the journey and visit jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

# Column names of the raw click log.
USER = "userid"
TIME = "eventtimestamp"
REFERRER = "referrerurl"
TARGET = "targeturl"
PLATFORM = "platform"
SEQ = "seq"
CLICK_COLUMNS = (USER, TIME, REFERRER, TARGET, PLATFORM)

# Timeline order of one user's clicks: time, then load position.
TIMELINE = (TIME, SEQ)


@dataclass(frozen=True)
class Settings:
    """Parameters of the analysis.

    site            destination; a URL is on-site when it contains this text.
                    A column instead of a text names each row's own site.
    placeholder     stands in for a missing referrer in journeys.
    gap_limit       seconds; a longer gap opens a new part of a session.
    sample_fraction share of each user's gaps used to fit the gap model.
    engagement_q    quantile of visit duration that marks high engagement.
    chunk_seconds   width of the time slices a busy user's timeline is cut
                    into, so that a user with a huge share of all clicks is
                    spread over many tasks.
    whole_rows      a user with more rows than this is busy; the others stay
                    in one piece.
    """

    site: str | Column = "https://www.trips.example"
    placeholder: str = "https://www.this_is_an_empty_string.com"
    gap_limit: int = 1800
    sample_fraction: float = 0.1
    engagement_q: float = 0.9
    chunk_seconds: int = 900
    whole_rows: int = 50_000

    @property
    def slices(self) -> tuple[int, int]:
        return self.chunk_seconds, self.whole_rows

    @property
    def placeholder_host(self) -> str:
        """Authority of the placeholder URL, as it shows up in host lists."""
        rest = self.placeholder.split("//", 1)[-1]
        for stop in "/?#":
            rest = rest.split(stop, 1)[0]
        return rest


DEFAULT = Settings()
