-- Export tag of every configured point.
SELECT id AS point_id, 'SEN_' || CAST(id AS VARCHAR) AS sensor FROM pointconfig
