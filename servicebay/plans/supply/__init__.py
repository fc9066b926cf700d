"""Spare parts supply chain jobs: deliveries, suppliers, routes and stock."""
