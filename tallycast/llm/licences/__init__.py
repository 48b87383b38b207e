"""Licence notice detection in documents."""

from tallycast.llm.licences.model import UNKNOWN, LicenceModel, fit_licence_model
from tallycast.llm.licences.scan import find_licence_notices, scan_licences

__all__ = [
    "UNKNOWN",
    "LicenceModel",
    "find_licence_notices",
    "fit_licence_model",
    "scan_licences",
]
