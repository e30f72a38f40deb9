"""Index of the built-in jobs by name, and parsing of their command-line settings."""

import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from keyatlas.queries import (
    branches,
    catalog,
    discovery,
    estimates,
    graphs,
    integrity,
    loads,
    models,
    references,
    registry,
    steps,
    stored,
    streams,
    typed,
    values,
)

Job = Callable[..., DataFrame]

_MODULES = (
    discovery,
    registry,
    catalog,
    loads,
    stored,
    typed,
    values,
    integrity,
    references,
    branches,
    graphs,
    streams,
    estimates,
    models,
    steps,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


class SettingError(ValueError):
    """Raised when a setting is unknown or its value cannot be parsed."""


def get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding ``spark``, ``folder`` and ``output``."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "folder", "output")
    }


def parse_settings(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into keyword arguments. Strings and ISO timestamps are unquoted; the rest is JSON."""
    parameters, settings = get_job_settings(job), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SettingError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        try:
            settings[name] = _parse_value(text, parameters[name].annotation)
        except (TypeError, ValueError) as error:
            raise SettingError(f"cannot read {name}={text}: {error}") from error
    return settings


def parse_instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_value(text: str, target_type: type) -> object:
    if isinstance(target_type, UnionType):
        return None if text == "null" else _parse_value(text, get_args(target_type)[0])
    if target_type is datetime:
        return parse_instant(text)
    return text if target_type is str else _from_json(json.loads(text), target_type)


def _from_json(value: object, target_type: type) -> object:
    if is_dataclass(target_type):
        return target_type(**value)
    if get_origin(target_type) is Sequence:
        return [
            _from_json(item, *get_args(target_type)) for item in _from_json(value, list)
        ]
    if not isinstance(
        value,
        int | float if target_type is float else get_origin(target_type) or target_type,
    ):
        raise TypeError(f"{value!r} is no {target_type.__name__}")
    return value
