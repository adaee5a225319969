SELECT cell[1] AS provider_id, cell[2] AS provider_name, cell[3] AS specialty, * EXCLUDE (dashboard, cell)
FROM dashboard_cells WHERE dashboard = 'provider'
