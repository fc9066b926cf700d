"""Billing jobs: line prices, invoices, bills, revenue and payroll."""
