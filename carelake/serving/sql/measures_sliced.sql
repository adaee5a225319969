SELECT cell[1] AS payer_name, * EXCLUDE (dashboard, cell) FROM dashboard_cells WHERE dashboard = 'sliced'
