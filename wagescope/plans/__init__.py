"""Composed relations: staging, intermediate, facts, marts, reports and builds."""
