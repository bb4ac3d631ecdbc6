"""Spark jobs that prioritize a lender's overdue accounts for collections outreach."""

from callsheet.plans.portfolio import Portfolio
from callsheet.policy import Policy

__all__ = ["Policy", "Portfolio"]
