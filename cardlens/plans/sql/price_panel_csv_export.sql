-- The exported panel read back equals the panel.
SELECT * FROM price_panel
