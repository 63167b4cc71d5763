SELECT id, new_markers, old_snapshot, snapshot, snapshot < old_snapshot AS moved_back,
       if(new_markers > 0, TIMESTAMP '2024-03-01', modified) AS modified
FROM advanced_tables
