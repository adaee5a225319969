SELECT * EXCLUDE (dashboard, cell) FROM dashboard_cells WHERE dashboard = 'overall'
