"""Business parameters shared by the jobs, with the service's defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # The reporting calendar: local day of the receive time in this zone.
    time_zone: str = "America/Argentina/Tucuman"
    # The only channel and source whose traffic is tracked.
    channel: str = "whatsapp"
    # A case is abandoned when its last inbound message waited this long.
    abandonment_hours: int = 24
    # Team fallbacks for a case opened by a message that carries no team.
    unknown_team_uuid: str = "unknown"
    unknown_team_name: str = "Sin equipo asignado"
    # Default colour of a chart annotation.
    annotation_color: str = "#EF553B"
    # Composite agent score: weights of SLA, resolution and inverted
    # abandonment percentages, in hundredths (they sum to 0.80).
    weight_sla: int = 35
    weight_resolution: int = 25
    weight_abandonment: int = 20
    # Width, in seconds, of the time slices that split one conversation's
    # events for the ordered scans. A slice is the largest unit of work one
    # task receives for a single conversation.
    scan_slice_seconds: int = 60
    # Conversations with up to so many events are scanned whole, without slices.
    whole_conversation_events: int = 1000
    # Files that each addition to the message archive is dealt to, by uuid.
    archive_buckets: int = 64
    # Streaming only: buckets of conversations that the case state is kept in.
    # A pipeline keeps the number that it started with.
    state_buckets: int = 64


DEFAULTS = Settings()
