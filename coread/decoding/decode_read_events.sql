SELECT ds, well_formed, coalesce(COLUMNS(* EXCLUDE (ds, well_formed)), '')
FROM (SELECT ds, well_formed,
             texts[list_position(names, 'os')] AS os,
             texts[list_position(names, 'phone_udid2')] AS phone_udid2,
             texts[list_position(names, 'phone_softversion')] AS phone_softversion,
             texts[list_position(names, 'last_cpid')] AS last_cpid,
             texts[list_position(names, 'package_name')] AS package_name,
             texts[list_position(names, 'appkey')] AS appkey,
             texts[list_position(names, 'sdk_version')] AS sdk_version,
             texts[list_position(names, 'cpid')] AS cpid,
             texts[list_position(names, 'currentnetworktype')] AS currentnetworktype,
             texts[list_position(names, 'type')] AS type,
             texts[list_position(names, 'phone_imei')] AS phone_imei,
             texts[list_position(names, 'phone_apn')] AS phone_apn,
             texts[list_position(names, 'phone_udid')] AS phone_udid,
             texts[list_position(names, 'gatewayip')] AS gatewayip,
             texts[list_position(names, 'phone_mac')] AS phone_mac,
             texts[list_position(names, 'phone_imsi')] AS phone_imsi,
             texts[list_position(names, 'phone_city')] AS phone_city,
             texts[list_position(names, 'src_code')] AS src_code,
             texts[list_position(names, 'status')] AS status,
             texts[list_position(names, 'time')] AS time,
             texts[list_position(names, 'event_id')] AS event_id,
             texts[list_position(names, 'server_time')] AS server_time,
             texts[list_position(names, 'uid')] AS uid,
             texts[list_position(names, 'appudid')] AS appudid,
             texts[list_position(names, 'gid')] AS gid,
             texts[list_position(names, 'appid')] AS appid,
             texts[list_position(names, 'userarea')] AS userarea
      FROM named_parts)
